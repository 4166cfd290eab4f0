from faregate.datasets import RIDERSHIP, STATIONS
from faregate.sources.pages import (
    PageRecords,
    decode_pages,
    pandas_page_transform,
    read_page_files,
    write_page_files,
)
from tests.compare import collect_rows
from tests.made_up import input_frame, record, response


def responses(spark, *rows):
    return input_frame(spark, "ridership_pages", list(rows))


def test_only_json_arrays_of_objects_are_valid_pages(spark):
    valid_body_counts = {"[]": 0, " [ ]\n": 0, '[{}, {"a": [1]}]': 2}
    # Intentionally malformed response bodies.
    invalid_bodies = [
        None,
        "",
        "null",
        "{}",
        "[",
        '[{"a":"b"}',
        "[1]",
        "[null]",
        "[{},[]]",
        "[{}] x",
        "[{}]]",
        "[{}],[]",
    ]
    invalid_bodies += [
        "[{'a':1}]",
        '[{"a":NaN}]',
        '[{"a":1,}]',
        '[{"a":"1"}],null] junk',
        '[{}],[{"end":"0"}]] junk',
    ]
    pages_df = decode_pages(
        responses(
            spark,
            *(
                response(n, body)
                for n, body in enumerate([*valid_body_counts, *invalid_bodies])
            )
        )
    )
    assert dict(
        pages_df.select("body", "record_count").collect()
    ) == valid_body_counts | dict.fromkeys(invalid_bodies)


def test_fields_decode_to_strings_or_compact_json_and_duplicate_keys_keep_last_value(
    spark,
):
    body = r'[{"s": "é", "t": "null", "n": null, "o": {"z": 1.5, "a": [true, " "]}, "twice": "1", "twice": null}]'
    (decoded_record,) = (
        decode_pages(responses(spark, response(1, body))).first().records
    )
    assert decoded_record.fields == {
        "s": "é",
        "t": "null",
        "n": None,
        "o": '{"z":1.5,"a":[true," "]}',
        "twice": None,
    }


def test_invalid_responses_and_unknown_fields_are_rejected_with_reason(spark):
    responses_df = responses(
        spark,
        response(1, [record(), record(Borough="North")]),
        response(2, "[]", http_status=500),
        response(3, None, http_status=None),
        response(4, "[{"),
        response(5, []),
    )
    records = PageRecords(responses_df, RIDERSHIP)
    batch = records.batch()
    assert collect_rows(records.pages(), "fetch_id", "record_count") == [
        (1, 2),
        (2, None),
        (3, None),
        (4, None),
        (5, 0),
    ]
    assert collect_rows(batch.accepted(), "fetch_id", "position") == [(1, 0)]
    assert collect_rows(batch.rejected(), "position", "problems") == [
        (1, [("Borough", "North", "unknown_field")])
    ]
    assert collect_rows(batch.unreadable, "fetch_id", "problems") == [
        (2, [("body", "[]", "error_status")]),
        (3, [("body", None, "no_response")]),
        (4, [("body", "[{", "bad_body")]),
    ]


def test_page_files_round_trip(spark, tmp_path):
    responses_df = responses(
        spark,
        response(1, '[{"a":"é\\n"}\r\n]'),
        response(2, None, http_status=None),
        response(3, ""),
    )
    write_page_files(responses_df, str(tmp_path))
    assert collect_rows(read_page_files(spark, str(tmp_path))) == collect_rows(
        responses_df
    )


def test_pandas_transform_receives_full_page_and_can_reshape_it(spark):
    def reshape(page_pdf):
        return (
            page_pdf.rename(columns={"name": "station_complex"})
            .assign(lines=len(page_pdf))
            .iloc[1:]
        )

    responses_df = responses(
        spark,
        response(1, [{"name": "A"}, {"name": "B", "at_t": "Yes"}, {"name": "C"}]),
        response(2, [{"name": "D"}]),
        response(3, []),
        response(4, "junk"),
    )
    batch = PageRecords(responses_df, STATIONS, pandas_page_transform(reshape)).batch()
    accepted_rows = collect_rows(
        batch.accepted(), "position", "station_complex", "lines", "att"
    )
    assert accepted_rows == [(1, "B", "3", True), (2, "C", "3", None)]
    assert collect_rows(batch.unreadable, "fetch_id") == [(4,)]
