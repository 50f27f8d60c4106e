"""Cleaning, profiling and ranking reports over the scraped and repository tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strip
from ..operators.clean import duplicate_report, null_profile, rows_left, value_counts
from ..operators.ranking import dense_rank_desc, top_k
from ..session import scratch_path
from ..sources.tables import read_table
from .authorship import canonical_lists, distinct_lines

# Date values of the scrape that are not plausible publication years.
IMPLAUSIBLE_DATES = ["85", "1963", "1976", "1978", "2031"]
UNSPECIFIED = "UNSPECIFIED"
UNKNOWN = "Unknown"
YEAR_RANGE = (1980, 2026)


def roster_names(roster: DataFrame) -> DataFrame:
    """``roster_pos, researcher`` with the name stripped."""
    return roster.select("roster_pos", strip("researcher").alias("researcher"))


def member_publications(papers: DataFrame, roster: DataFrame) -> DataFrame:
    """Publication rows whose trimmed owner is a trimmed roster name, tagged with its position.

    Exact repeats stay, so the output is a bag-subset of the input.
    """
    members = roster_names(roster).withColumnRenamed("researcher", "_member")
    rows = papers.withColumn("_owner", strip("owner"))
    joined = rows.join(members, rows["_owner"] == members["_member"])
    return joined.select(F.col("_member").alias("owner"), "roster_pos", "row_pos", "title",
                         "author_list", "venue", "citations", "year")


def article_rules() -> dict[str, Column]:
    """What a member's scraped article must satisfy, by rule."""
    return {
        "date": F.col("date").isNotNull() & ~F.col("date").isin(IMPLAUSIBLE_DATES),
        "citation": F.col("citation").isNotNull()
        & ((F.col("citation") == UNKNOWN) | F.col("citation").rlike(r"\A[0-9]+\z")),
        "publisher": F.col("publisher").isNotNull(),
    }


def clean_scrape(articles: DataFrame, roster: DataFrame) -> DataFrame:
    """The cleaned article table: roster owners, plausible dates, parsed counts."""
    members = roster_names(roster).select(F.col("researcher").alias("_member")).distinct()
    rows = articles.withColumn("_owner", strip("owner_name"))
    rows = rows.join(members, rows["_owner"] == members["_member"], "left_semi")
    for rule in article_rules().values():
        rows = rows.filter(rule)
    return rows.select(
        F.col("_owner").alias("owner"), "title", "authors", "conference", "journal", "publisher",
        F.when(F.col("citation") == UNKNOWN, F.lit(None)).otherwise(
            F.col("citation").try_cast("long")).alias("citations"),
        F.when(F.col("date") == UNKNOWN, F.lit(None)).otherwise(
            F.col("date").try_cast("int")).alias("year"))


class CleaningReport:
    """The checks run before cleaning the scrape, and the cleaned table."""

    def __init__(self, articles: DataFrame, roster: DataFrame):
        self.nulls = null_profile(articles)
        self.duplicates = duplicate_report(articles, ["title"])
        self.cleaned = clean_scrape(articles, roster)

    def write(self, out_dir: str) -> str:
        self.nulls.write.mode("overwrite").parquet(f"{out_dir}/null_profile")
        self.duplicates.write.mode("overwrite").parquet(f"{out_dir}/duplicates")
        self.cleaned.write.mode("overwrite").parquet(f"{out_dir}/articles")
        return f"{out_dir}/articles"


def citation_totals(cleaned: DataFrame) -> DataFrame:
    """Summed citations per owner over rows with a numeric count, most cited first."""
    return (cleaned.filter(F.col("citations").isNotNull())
            .groupBy("owner").agg(F.sum("citations").alias("total_citations"),
                                  F.count("*").alias("papers"))
            .orderBy(F.col("total_citations").desc(), F.col("owner").asc()))


def mean_citations(cleaned: DataFrame) -> DataFrame:
    """Mean citations per owner; 'Unknown' counts are left out, not read as 0."""
    return (cleaned.filter(F.col("citations").isNotNull())
            .groupBy("owner").agg(F.avg("citations").alias("mean_citations"),
                                  F.count("*").alias("papers"))
            .orderBy(F.col("mean_citations").desc(), F.col("owner").asc()))


def top_values(df: DataFrame, col: str, k: int, out_col: str) -> DataFrame:
    """The ``k`` most frequent whole values of ``col`` other than NULL and UNSPECIFIED."""
    counts = (df.filter(F.col(col).isNotNull() & (F.col(col) != UNSPECIFIED))
              .groupBy(F.col(col).alias(out_col)).agg(F.count("*").alias("records")))
    return top_k(counts, k, [F.col("records").desc(), F.col(out_col).asc()]).select(
        out_col, "records", "rank")


def top_researchers(records: DataFrame, whitelist: DataFrame, k: int = 20) -> DataFrame:
    """Listed researchers with the most titled repository records."""
    listed = whitelist.select(F.col("researcher").alias("_w")).distinct()
    rows = records.filter(F.col("title").isNotNull())
    rows = rows.join(listed, rows["research_name"] == listed["_w"], "left_semi")
    counts = rows.groupBy(F.col("research_name").alias("researcher")).agg(
        F.count("*").alias("records"))
    return top_k(counts, k, [F.col("records").desc(), F.col("researcher").asc()]).select(
        "researcher", "records", "rank")


def ranking_comparison(roster: DataFrame, papers: DataFrame, records: DataFrame) -> DataFrame:
    """Per member: profile-list lines and repository records, each with a dense rank."""
    members = roster_names(roster)
    lines = distinct_lines(papers).select("row_pos", strip("owner").alias("researcher"))
    prof = lines.groupBy("researcher").agg(F.count("*").alias("profile_papers"))
    repo = (records.filter(F.col("title").isNotNull())
            .select(strip("research_name").alias("researcher"), "id_code")
            .groupBy("researcher").agg(F.countDistinct("id_code").alias("repository_records")))
    out = (members.join(prof, "researcher", "left").join(repo, "researcher", "left")
           .fillna(0, ["profile_papers", "repository_records"]))
    out = dense_rank_desc(out, "profile_papers", "profile_rank")
    out = dense_rank_desc(out, "repository_records", "repository_rank")
    return out.select("researcher", "roster_pos", "profile_papers", "repository_records",
                      "profile_rank", "repository_rank")


def years_frequency(papers: DataFrame) -> DataFrame:
    """Lines and distinct titles per year value, NULL and implausible years included."""
    lines = distinct_lines(papers)
    return lines.groupBy("year").agg(F.count("*").alias("lines"),
                                     F.countDistinct(F.lower(strip("title"))).alias("titles"))


def duplicates_per_list(papers: DataFrame) -> DataFrame:
    """Per owner: repeated lines, titles listed twice, and titles shared with other owners."""
    key = F.lower(strip("title"))
    per_owner = papers.groupBy("owner").agg(
        F.count("*").alias("rows"), F.countDistinct("row_pos").alias("lines"),
        F.countDistinct(key).alias("titles"))
    owner_titles = papers.select("owner", key.alias("_t")).distinct()
    shared_keys = (owner_titles.groupBy("_t").agg(F.count("*").alias("_owners"))
                   .filter(F.col("_owners") > 1))
    shared = (owner_titles.join(shared_keys, "_t", "left_semi")
              .groupBy("owner").agg(F.count("*").alias("shared_titles")))
    out = per_owner.join(shared, "owner", "left").fillna(0, ["shared_titles"])
    return out.select("owner", "rows", "lines", (F.col("rows") - F.col("lines")).alias("repeated_rows"),
                      "titles", (F.col("lines") - F.col("titles")).alias("repeated_titles"),
                      "shared_titles")


def cleaning_shapes(articles: DataFrame, roster: DataFrame, records: DataFrame, whitelist: DataFrame) -> DataFrame:
    """What every cleaning rule leaves of the scrape and of the repository export."""
    members = roster_names(roster).select(F.col("researcher").alias("_member")).distinct()
    owned = articles.join(members, strip("owner_name") == F.col("_member"), "left")
    listed = whitelist.select(F.col("researcher").alias("_listed")).distinct()
    named = records.join(listed, F.col("research_name") == F.col("_listed"), "left")
    return rows_left(owned, "scraped_articles", {"owner": F.col("_member").isNotNull()} | article_rules()).union(
        rows_left(named, "repository_records", {"title": F.col("title").isNotNull(),
                                                "researcher": F.col("_listed").isNotNull()}))


def repair_owners(articles: DataFrame, roster: DataFrame) -> DataFrame:
    """Owner values that hold a whole author list, replaced by the only member on that list.

    Adds ``old_owner`` and ``replaced``.  Lists with no member or several stay as they are.
    """
    members = roster_names(roster).select(F.col("researcher").alias("_member")).distinct()
    wrong = articles.select("owner_name").distinct().join(members, strip("owner_name") == F.col("_member"), "left_anti")
    pieces = F.transform(F.split("owner_name", ", "), strip)
    named = (wrong.where(F.size(pieces) > 1).select("owner_name", F.explode(F.array_distinct(pieces)).alias("_piece"))
             .join(members, F.col("_piece") == F.col("_member")))
    repairs = (named.groupBy(F.col("owner_name").alias("_wrong")).agg(F.min("_member").alias("_right"), F.count("*").alias("_n"))
               .where("_n = 1"))
    found = articles.join(repairs, F.col("owner_name") == F.col("_wrong"), "left")
    changed = {"owner_name": F.coalesce("_right", "owner_name")}
    return found.select(*(changed.get(c, F.col(c)).alias(c) for c in articles.columns),
                        F.col("owner_name").alias("old_owner"), F.col("_right").isNotNull().alias("replaced"))


def paper_records(papers: DataFrame, aliases: DataFrame, records: DataFrame) -> DataFrame:
    """One record per paper, a paper being a title without regard to case and outer white space.

    Title, authors and venue come from the first line that has them; the year is the one that
    most lines give, the earlier one of a tie.  Lines without a title are left out.
    """
    key = F.lower(strip("title"))
    lines = distinct_lines(papers).join(canonical_lists(papers, aliases).select("row_pos", "authors"), "row_pos")
    deposited = records.select(key.alias("_deposited")).distinct()
    catalogue = lines.where("title is not null").groupBy(key.alias("paper")).agg(
        F.min_by(F.struct(strip("title").alias("title"), "authors"), "row_pos").alias("_first"),
        F.countDistinct("source_file").alias("lists"), F.max("citations").alias("citations"),
        F.mode(F.when(F.col("year").between(*YEAR_RANGE), F.col("year")), True).alias("year"),
        F.min_by("venue", F.when(F.col("venue").isNotNull(), F.col("row_pos"))).alias("venue"))
    return (catalogue.join(deposited, F.col("paper") == F.col("_deposited"), "left")
            .select("paper", "_first.title", "_first.authors", "lists", "citations", "year", "venue",
                    F.col("_deposited").isNotNull().alias("deposited")))


# ---------------------------------------------------------------------------
# Jobs over a dataset folder
# ---------------------------------------------------------------------------

def load_member_publications(spark: SparkSession, folder: str) -> DataFrame:
    """Members' publication rows read with a declared schema, written and read back."""
    rows = member_publications(read_table(spark, folder, "profile_papers"),
                               read_table(spark, folder, "faculty_roster"))
    out = scratch_path(spark, "member-publications")
    rows.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def clean_scraped_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned scrape, after the NULL and duplicate checks are written alongside it."""
    report = CleaningReport(read_table(spark, folder, "scraped_articles"),
                            read_table(spark, folder, "faculty_roster"))
    path = report.write(scratch_path(spark, "clean-scrape"))
    return spark.read.parquet(path)


def _cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return clean_scrape(read_table(spark, folder, "scraped_articles"),
                        read_table(spark, folder, "faculty_roster"))


def scraped_citation_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total citations per member over the cleaned scrape."""
    return citation_totals(_cleaned(spark, folder))


def scraped_mean_citations(spark: SparkSession, folder: str) -> DataFrame:
    """Mean citations per paper per member over the cleaned scrape."""
    return mean_citations(_cleaned(spark, folder))


def scraped_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency tables of owner, year, journal and publisher in the raw scrape."""
    return value_counts(read_table(spark, folder, "scraped_articles"),
                        ["owner_name", "date", "journal", "publisher"])


def repository_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count of every repository column."""
    return null_profile(read_table(spark, folder, "repository_records"))


def repository_top_researchers(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty listed researchers with the most titled records."""
    return top_researchers(read_table(spark, folder, "repository_records"),
                           read_table(spark, folder, "scholar_whitelist"))


def repository_top_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent subject strings."""
    return top_values(read_table(spark, folder, "repository_records"), "subject", 20, "subject")


def repository_top_faculties(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent faculty-and-centre strings."""
    return top_values(read_table(spark, folder, "repository_records"), "faculties", 10, "faculty")


def source_ranking_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Profile-list and repository counts per member, with their ranks."""
    return ranking_comparison(read_table(spark, folder, "faculty_roster"),
                              read_table(spark, folder, "profile_papers"),
                              read_table(spark, folder, "repository_records"))


def papers_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of publication years on the profile lists."""
    return years_frequency(read_table(spark, folder, "profile_papers"))


def profile_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated lines, repeated titles and shared titles per publication list."""
    return duplicates_per_list(read_table(spark, folder, "profile_papers"))


def cleaning_shape_report(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts before cleaning and after each cleaning rule."""
    return cleaning_shapes(*(read_table(spark, folder, name) for name in (
        "scraped_articles", "faculty_roster", "repository_records", "scholar_whitelist")))


def repair_scraped_owners(spark: SparkSession, folder: str) -> DataFrame:
    """The scrape with repaired owners; every replacement is stored with its row count."""
    out = scratch_path(spark, "repaired-owners")
    repair_owners(read_table(spark, folder, "scraped_articles"),
                  read_table(spark, folder, "faculty_roster")).write.parquet(f"{out}/articles")
    articles = spark.read.parquet(f"{out}/articles")
    (articles.where("replaced").groupBy("old_owner", "owner_name").agg(F.count("*").alias("rows"))
     .write.parquet(f"{out}/replacements"))
    return articles


def paper_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Every paper on the publication lists once, written as a table and read back."""
    out = scratch_path(spark, "paper-catalogue")
    paper_records(*(read_table(spark, folder, name) for name in (
        "profile_papers", "name_aliases", "repository_records"))).write.parquet(out)
    return spark.read.parquet(out)
