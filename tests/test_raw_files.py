import gzip

from halfstar.session import create_local_dataframe
from halfstar.sources.raw_files import parse_rating_lines, read_catalogue, read_ratings
from tests.comparison import collect_sorted_rows
from tests.samples import write_lines

# The malformed lines in this module are synthetic.


def test_unparseable_fields_become_null_and_malformed_lines_are_counted(
    spark, tmp_path
):
    lines = [
        "1::2::3.5::4",
        "1::2::3.5::4",
        " 01 ::NA::45::-1",
        "::::::",
        "",
        "1::2::3",
        "1::2::3::4::",
    ]
    result = read_ratings(spark, write_lines(tmp_path / "ratings.dat", lines))
    assert collect_sorted_rows(result.rows) == [
        (None, None, None, None),
        (1, None, 45.0, -1),
        (1, 2, 3.5, 4),
        (1, 2, 3.5, 4),
    ]
    assert (result.n_lines, result.n_malformed) == (7, 3)


def test_reads_nested_directories_crlf_and_gzip(spark, tmp_path):
    write_lines(tmp_path / "2020" / "a.dat", ["1::2::3::4\r"])
    (tmp_path / "b.dat.gz").write_bytes(gzip.compress(b"5::6::1::8"))
    assert collect_sorted_rows(read_ratings(spark, tmp_path).rows) == [
        (1, 2, 3.0, 4),
        (5, 6, 1.0, 8),
    ]


def test_reject_reason_is_first_failed_check(spark):
    expected = {
        "x::x::x": "field_count",
        "x::x::x::x": "user_id",
        "1::x::x::x": "item_id",
        "1::2::5.5::x": "rating",
        "1::2::5::0": "ts",
        "1::2::5::1": None,
    }
    parsed_df = parse_rating_lines(
        create_local_dataframe(spark, [(line,) for line in expected], "line string")
    )
    assert dict(parsed_df.select("line", "reason").collect()) == expected


def test_catalogue_text_is_preserved_verbatim(spark, tmp_path):
    lines = ['1::"Q" x, y (1995)::A', '2::"open\\::é ', "x::t::g", "", "1::again"]
    assert collect_sorted_rows(
        read_catalogue(spark, write_lines(tmp_path / "items.dat", lines))
    ) == [
        (None, "", ""),
        (None, "t", "g"),
        (1, '"Q" x, y (1995)', "A"),
        (1, "again", ""),
        (2, '"open\\', "é "),
    ]
