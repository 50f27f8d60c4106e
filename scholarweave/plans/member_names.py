"""Where members' names turn up: as other spellings, and on papers their own lists lack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.names import split_authors, title_name, unify_apostrophes
from ..functions.text import strip
from ..operators.iterate import materialize
from ..operators.name_search import matching_forms, name_form, names_in_texts
from ..sources.tables import read_table
from .authorship import alias_table, distinct_lines, listed_authors
from .collaboration import roster_members


def suggest_aliases(papers: DataFrame, whitelist: DataFrame, aliases: DataFrame, roster: DataFrame) -> DataFrame:
    """New alias rows to check by hand: names in use that probably mean a member.

    Names that an alias row already replaces, and those equal to the member's name but for case,
    are left out.  ``lines`` counts the paper lines that have the name.
    """
    # Copies of a line name the same authors, so they need not be removed first.
    occurrences = listed_authors(papers.select("row_pos", "author_list"))
    spellings = materialize(occurrences.select("author").distinct().withColumn("alias", title_name("author")))
    names = (spellings.select("alias").union(whitelist.select(title_name("researcher"))).distinct()
             .join(alias_table(aliases).select("alias"), "alias", "left_anti"))
    names = materialize(names.withColumn("a", name_form(F.col("alias"))))
    members = roster_members(roster).select("roster_pos", F.col("member").alias("author"), name_form(F.col("member")).alias("b"))
    found = materialize(names.join(matching_forms(names, members), "a").join(members, "b")
                        .where(F.lower("alias") != F.lower("author")).select("alias", "roster_pos", "author", "ratio"))
    # Lines are counted for the suggested names only, which are few.
    suggested = spellings.join(found.select("alias").distinct(), "alias")
    lines = occurrences.join(suggested, "author").groupBy("alias").agg(F.count_distinct("row_pos").alias("lines"))
    return found.join(lines, "alias", "left").fillna(0, ["lines"]).select("alias", "roster_pos", "author", "ratio", "lines")


def papers_not_listed(papers: DataFrame, roster: DataFrame) -> DataFrame:
    """Papers whose author text contains a member's name but which are not on the member's list.

    The name may stand inside a longer one; ``whole_name`` says whether it is ever a complete author.
    """
    def same_case(text):
        return unify_apostrophes(F.lower(text))

    members = roster.select("roster_pos", strip("researcher").alias("researcher")).withColumn("name", same_case(F.col("researcher")))
    lines = materialize(distinct_lines(papers).select(
        "row_pos", same_case(strip("owner")).alias("owner"), F.lower(strip("title")).alias("paper"),
        same_case(F.col("author_list")).alias("authors"), "citations"))
    naming = names_in_texts(lines, "authors", members, "name").select(
        F.col("found_name").alias("name"), "paper", "row_pos", "citations",
        F.exists(split_authors("authors"), lambda a: strip(a) == F.col("found_name")).alias("whole"))
    own = lines.select(F.col("owner").alias("name"), "paper").distinct()
    papers_of_names = (naming.groupBy("name", "paper")
                       .agg(F.count("*").alias("lines"), F.max("citations").alias("citations"), F.max("whole").alias("whole_name"))
                       .join(own, ["name", "paper"], "left_anti"))
    return members.join(papers_of_names, "name").select("roster_pos", "researcher", "paper", "lines", "citations", "whole_name")


def alias_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Names on the publication lists and the whitelist that probably mean a roster member."""
    return suggest_aliases(*(read_table(spark, folder, t) for t in ("profile_papers", "scholar_whitelist", "name_aliases", "faculty_roster")))


def unlisted_member_papers(spark: SparkSession, folder: str) -> DataFrame:
    """Papers on colleagues' lists that name a member whose own list lacks them."""
    return papers_not_listed(read_table(spark, folder, "profile_papers"), read_table(spark, folder, "faculty_roster"))
