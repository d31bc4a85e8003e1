"""Parsing raw rating and catalogue lines, odd lines included."""

import datetime as dt

from ratingkit.sources.text import parse_catalog_lines, parse_rating_lines

# Made-up raw lines covering the ways a release can be dirty.
RATING_LINES = [
    ("r.dat", 1, "UserID::MovieID::Rating::Timestamp"),
    ("r.dat", 2, "1::10::4::946684800"),
    ("r.dat", 3, "1::10::4.0::946684800\r"),
    ("r.dat", 4, " 2 :: 11 :: 3.5 :: 946684801 "),
    ("r.dat", 5, "3::12::4,5::946684800"),
    ("r.dat", 6, "3::12::7::946684800"),
    ("r.dat", 7, "3::12::0::946684800"),
    ("r.dat", 8, "3::tt12::3::946684800"),
    ("r.dat", 9, "3::12::3"),
    ("r.dat", 10, "3::12::3::946684800::"),
    ("r.dat", 11, ""),
    ("r.dat", 12, "NA::12::3::946684800"),
    ("r.dat", 13, "4::13::0.5::946684800\r\r"),
    ("r.dat", 14, "1::10::4::946684800"),
    ("r.dat", 15, "\t"),
    ("r.dat", 16, "5::14::-1::946684800"),
]


def test_rating_lines(spark):
    lines = spark.createDataFrame(RATING_LINES, "file_name string, line_no long, line string")
    valid, bad = parse_rating_lines(lines)
    got = {r["line_no"]: r for r in valid.collect()}
    assert sorted(got) == [2, 3, 4, 13, 14]
    assert got[3]["rating"] == 4.0 and got[4]["user_id"] == 2 and got[4]["rating"] == 3.5
    assert got[2]["rated_at"] == dt.datetime(2000, 1, 1, 0, 0, 0)
    reasons = {r["line_no"]: r["reason"] for r in bad.collect()}
    assert set(reasons) == {1, 5, 6, 7, 8, 9, 10, 11, 12, 15, 16}
    assert reasons[11] == "blank" and reasons[9] == "field count" and reasons[6] == "rating"
    assert valid.count() + bad.count() == len(RATING_LINES)


CATALOG_LINES = [
    ("m.dat", 1, "1::Harbour: Part Two (1999)::Comedy|Drama"),
    ("m.dat", 2, "2::Odd \"Quote\", Title (2000)::Drama::Extra"),
    ("m.dat", 3, "3::No Genres (2001)"),
    ("m.dat", 4, "#4::Bad Id (2002)::Drama"),
    ("m.dat", 5, ""),
    ("m.dat", 6, "5::Trailing (2003)::Action::\r"),
    ("m.dat", 7, "1::Later Copy (1999)::Horror"),
    ("n.dat", 1, " 6 ::Spaced Id ::Crime"),
]


def test_catalog_lines(spark):
    lines = spark.createDataFrame(CATALOG_LINES, "file_name string, line_no long, line string")
    cat, bad, repeated = parse_catalog_lines(lines)
    got = {r["movie_id"]: (r["title"], r["genres"]) for r in cat.collect()}
    assert got[1] == ("Harbour: Part Two (1999)", "Comedy|Drama")
    assert got[2] == ("Odd \"Quote\", Title (2000)", "Drama::Extra")
    assert got[3] == ("No Genres (2001)", "")
    assert got[5] == ("Trailing (2003)", "Action::")
    assert got[6] == ("Spaced Id ", "Crime")
    assert 4 not in got
    assert {r["line_no"] for r in bad.collect()} == {4, 5}
    assert [(r["movie_id"], r["n_lines"], r["line_no"]) for r in repeated.collect()] == [(1, 2, 1)]
