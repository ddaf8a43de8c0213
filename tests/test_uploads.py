"""Tests for CSV upload parsing and loading. All valid and malformed lines are synthetic."""

from stockcast.jobs.maintenance import load_uploads
from stockcast.schemas import FEED, UPLOAD
from stockcast.sources.uploads import (
    FEED_LAYOUT,
    RETAILER_LAYOUT,
    get_rejected_lines,
    get_valid_lines,
    parse_uploads,
)
from tests.builders import create_df, collect_sorted

FEED_HEADER = ",".join(FEED.names)
LONG_NAME = 'a"' * 20_000


def get_parse_results(spark, layout, lines):
    """Map each CSV line to its parsed values or its rejection reason."""
    content = "\r\n".join([",".join(layout.header), *lines])
    parsed_df = parse_uploads(
        create_df(spark, [(1, layout.view_name, content)], UPLOAD), layout
    )
    return {
        row.line: row.reason or tuple(row[name] for name in layout.schema.names)
        for row in parsed_df.collect()
    }


def test_parses_and_validates_retailer_lines(spark):
    expected = {
        "1,North,Retail": (1, "North", "Retail"),
        ' 2 ,"Hats, Inc.","the ""best"""': (2, "Hats, Inc.", 'the "best"'),
        '"17.0", Spaced ,NaN': (17, " Spaced ", "NaN"),
        '-3,,""': (-3, None, None),
        r"4,back\slash,Ünï": (4, r"back\slash", "Ünï"),
        '5,The "Hat" Shop,x': (5, 'The "Hat" Shop', "x"),
        '6,"' + LONG_NAME.replace('"', '""') + '",x': (6, LONG_NAME, "x"),
        "9223372036854775807.0,a,b": (2**63 - 1, "a", "b"),
        "9223372036854775808,a,b": "bad_value",
        '8,"a"\t,"" ': (8, "a", None),
        "9007199254740993.0,a,b": (2**53 + 1, "a", "b"),
        "4503599627370496.5,a,b": "bad_value",
        "7.5,a,b": "bad_value",
        ",a,b": "bad_value",
        "#8,a,b": "bad_value",
        "9,a": "bad_width",
        "9,a,b,": "bad_width",
        " ": "bad_width",
        '9,"open,b': "open_quote",
        '9,a,"b""': "open_quote",
    }
    assert get_parse_results(spark, RETAILER_LAYOUT, expected) == expected


def test_parses_and_validates_feed_lines(spark):
    expected = {
        "4100000000.0,2020.0,13,-1.5,.5,11": (4100000000, 2020, 13, -1.5, 0.5, 11),
        ' 1 , "2020" ,1,NaN, ,11': (1, 2020, 1, None, None, 11),
        '1,2020,1,""," ",11': (1, 2020, 1, None, None, 11),
        "1,2020,1,n/a,1,11": "bad_value",
        '1,2020,1,"1,5",1,11': "bad_value",
        "1,2020,1,12f,1,11": "bad_value",
        "1,2020,1,Infinity,1,11": "bad_value",
        "1,2020,NaN,1,1,11": "bad_value",
        "1,2147483648,1,1,1,11": "bad_value",
        "1e-999999999,2020,1,1,1e999999999,": "bad_value",
        "1,2020,1,1,5,1,11": "bad_width",
    }
    assert get_parse_results(spark, FEED_LAYOUT, expected) == expected


def test_requires_header_on_first_line_in_schema_order(spark):
    line = "1,2020,1,2,3,11"
    contents = [
        f"\N{BYTE ORDER MARK}{FEED_HEADER.upper()}\n{line}\n\n{line}\r\n",
        f"{','.join(reversed(FEED.names))}\n{line}",
        f"\n{FEED_HEADER}\n{line}",
        "",
        None,
        FEED_HEADER,
    ]
    files = [(file_id, "feed", content) for file_id, content in enumerate(contents)] + [
        (9, "other", contents[0])
    ]
    parsed_df = parse_uploads(create_df(spark, files, UPLOAD), FEED_LAYOUT)
    assert collect_sorted(get_valid_lines(parsed_df)) == [(0, 1, 2020, 1, 2, 3, 11)] * 2
    assert collect_sorted(
        get_rejected_lines(parsed_df).select("file_id", "reason")
    ) == [(file_id, "bad_header") for file_id in (1, 2, 3, 4)]


def test_load_uploads_is_idempotent(spark, tmp_path):
    uploads_df = create_df(
        spark,
        [(n, "feed", f"{FEED_HEADER}\n{n},2020,1,2,3,11\nbroken") for n in (1, 2)],
        UPLOAD,
    )
    load_uploads(uploads_df.filter("file_id = 1"), FEED_LAYOUT, str(tmp_path))
    feed_table, rejects_table = load_uploads(uploads_df, FEED_LAYOUT, str(tmp_path))
    assert collect_sorted(feed_table.read().select("file_id", "productsku")) == [
        (1, 1),
        (2, 2),
    ]
    assert collect_sorted(rejects_table.read()) == [
        (1, 3, "broken", "bad_width"),
        (2, 3, "broken", "bad_width"),
    ]
