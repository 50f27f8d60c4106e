"""Labelled sentences for the personal-data model: all people, numbers and keys are made up.

A marked stretch reads ``[kind|text]``; everything else is ordinary text.
"""

EXAMPLES = r"""
write to [email|jo.hale@post.example.org] before noon
her address is [email|m_ruiz77@mail4.example.com], not the old one
from [email|amy+lists@lab.example.net]. thanks
mail [email|k.ito@example.co.uk]; we answer within 2 days
reach [email|support@localhost] for help
cc [email|<r.blom@corp.example.com>] on all 3 threads
call [phone|+1 (202) 555-0143] after 6 pm
phone [phone|+49 30 5550 1928] or leave a note
tel [phone|(415) 555-0132] ask for Ann
fax [phone|020 7946 0018] until 5 pm
mobile [phone|087-555-0199], evenings only
my number is [phone|555-0174-220] since May
ring [phone|+353 1 555 0110] on day 4
call [phone|(017) 555-7713] again
the host [ip|192.0.2.44] went down at 10:45
blocked [ip|198.51.100.7] and [ip|203.0.113.90] for 24 hours
login from [ip|10.20.30.40:8080] failed 3 times
server [ip|172.16.254.1], rack 12
ping [ip|2001:db8:0:1::42] was lost
card [card|4111 1111 1111 1111] was charged
pay with [card|5500-0000-0000-0004] by 12 May
number [card|4012888888881881] expires 09/27
visa [card|4242424242424242] declined twice
token = [secret|"9fceb02d0ae598e95dc970b74767f19372d61af8"] keep it safe
token = [secret|"a94a8fe5ccb19ba61c4c0873d391e987982fbbd3"] in the file
token = [secret|"356a192b7913b04c54574d18c28d46e6395428ab"]
TOKEN = [secret|"DA4B9237BACCCDF19C0760CAB7AEC4A8359010B0"] was printed
key = [secret|77de68daecd823babbb58edb1c8e14d7106e83bb] for the build
secret: [secret|1b6453892473a467d07372d45eb05abc2031647a] do not share
password = [secret|hunter2x9kq4] for the test box
api_key = [secret|sk4f9a0b7c2d8e1f6a5b3c] expires soon
password: [secret|Tr0ub4dor3x] was changed
under CC BY-NC 4.0. all rights reserved
Apache License, Version 2.0. see the file
Public License, version 3. or later
in 1998 the town had 5,300 people
on 2021-03-04 we sold 17 of 250 items
pages 12-19 and table 3.2 show it
the price rose 4.5% to $1,299.00 in 2019
order 4785380592391135 shipped on day 9
parcel 5927243074273352 arrived
id 980791122334455 is not in use
chapter 7, section 7.1.3, line 220
at 10:45 and 11:30 on the 3rd
version 1.2.3 replaces 1.2.2
follow @anna_k or @lab7 for news
flight BA2490 seats 12a and 14c
commit 4f2a91c fixed 2 tests
room B12, floor 3, building 40
ratio 16:9 at 1920x1080, 60fps
he ran 10k in 41:07 and 5k in 19:55
see items 1) 2) and 3) below
score 3-2 after 90 minutes
isbn 978-3-16-148410-0 is out of print
"""
