"""Tests for CSV export parsing (checked against Python's csv module), order upserts and CSV source loading."""

from __future__ import annotations

import csv
import io
import random
import re
from collections import Counter
from datetime import datetime
from math import inf, nan

import pytest
from pyspark.errors import AnalysisException, PySparkException

from parcelwise.operators.csv_exports import EXPORT_SCHEMAS, VALIDATION_STATUSES
from parcelwise.plans import ingestion, orders
from parcelwise.sources.csv_tables import csv_path, read_csv, write_csv
from parcelwise.sources.published import OutputFolder
from parcelwise.sources.schemas import MARKETPLACE_SCHEMAS, MissingColumnError
from parcelwise.sources.scratch import materialize
from parcelwise.sources.tables import read_table
from tests import small_market
from tests.small_market import at
from tests.support import (
    assert_rows,
    assert_same_rows,
    run_reference_query,
    create_df,
    collect_stage_metrics,
    read_input_rows,
    to_sorted_tuples,
    write_tables,
)

ORDER_HEADER, REVIEW_HEADER = (",".join(columns) for columns in EXPORT_SCHEMAS.values())
NULL_MARKERS = {"", "NA", "N/A", "NULL", "null", "NaN", "nan", "None"}


def parse_value(text: str, data_type: str):
    if text in NULL_MARKERS:
        return None
    if data_type == "string":
        return text
    pattern = (
        r"\d{1,9}"
        if data_type == "int"
        else r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?"
    )
    if not re.fullmatch(pattern, text, re.ASCII):
        raise ValueError(text)
    return int(text) if data_type == "int" else datetime.fromisoformat(text)


def parse_reference_export(export: dict) -> tuple[bool, list[tuple[str, tuple]]]:
    """Return whether the header has all required columns, and each record's validation status and values."""
    schema = EXPORT_SCHEMAS[export["file_kind"]]
    buffer = io.StringIO(export["csv_text"].removeprefix("\ufeff"), newline="")
    header, *records = filter(None, csv.reader(buffer))
    header_ok = set(schema) <= set(header)

    def validate_record(record: list[str]) -> tuple[str, tuple]:
        fields = dict(zip(header, record))
        if not header_ok:
            return "refused", ()
        if len(record) != len(header):
            return "bad_width", ()
        if fields["order_id"] in NULL_MARKERS:
            return "no_key", ()
        try:
            return "accepted", tuple(
                parse_value(fields[name], data_type)
                for name, data_type in schema.items()
            )
        except ValueError:
            return "bad_value", ()

    return header_ok, [validate_record(record) for record in records]


def generate_random_texts(seed: int, n: int) -> list[str]:
    """Generate synthetic comments from characters that CSV readers often mishandle."""
    tokens = ['"', '""', ",", "\n", "\r\n", "\r", "\\", " ", "\t", "#", "'", "\0"]
    tokens += ["NA", "é", "📦", "\ufeff", "x"]
    rng = random.Random(seed)
    return ["".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(n)]


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    # Synthetic exports, many of them deliberately malformed.
    buffer = io.StringIO()
    comments = [*generate_random_texts(1, 500), 'a "long", long\nstory ' * 5_000]
    csv.writer(buffer).writerows(
        (f"o{n}", 3, text, "2024-01-02", "") for n, text in enumerate(comments)
    )
    timestamps = [
        "2024-02-29",
        "2023-02-29",
        "2024-01-01 24:00:00",
        "2024-1-1",
        "0000-01-01",
        "0001-01-01",
    ]
    timestamps += [
        "2024-01-01T10:00:00",
        "2024-01-01 10:00:00.5",
        " 2024-01-01",
        "2024-03-10 02:30:00",
    ]
    scores = ["007", "999999999", "1000000000", "-1", "4.0", "٣", '"5\n"', '"NULL"']
    files = [
        ("reviews", f"{REVIEW_HEADER}\n{buffer.getvalue()}"),
        (
            "reviews",
            REVIEW_HEADER + "".join(f"\nt,1,,{timestamp}," for timestamp in timestamps),
        ),
        (
            "reviews",
            REVIEW_HEADER + "".join(f"\r\n\r\ns,{score},,," for score in scores),
        ),
        (
            "reviews",
            f'\ufeff"note, extra",{REVIEW_HEADER}\n,a,1,,,\n,NA,x,,,\n""\n \n,a,1,,,,\n\n',
        ),
        ("reviews", REVIEW_HEADER),
        ("orders", f"{ORDER_HEADER.upper()}\na,b,c,,,,,\n"),
        ("orders", "order_id\n"),
        (
            "orders",
            ",".join(reversed(EXPORT_SCHEMAS["orders"]))
            + "\n,,,,2024-01-05,shipped, c ,o1" * 2,
        ),
    ]
    exports = [
        (file_id, kind, at("01-01"), text) for file_id, (kind, text) in enumerate(files)
    ]
    return write_tables(
        tmp_path_factory.mktemp("exports"),
        csv_exports=exports,
        **small_market.BASE_TABLES,
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request, monkeypatch):
    # Lower the threshold so that some files exercise the large-file code path.
    monkeypatch.setattr("parcelwise.operators.csv_exports.LARGE_FILE_BYTES", 10_000)
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("kind", EXPORT_SCHEMAS)
def test_accepted_and_quarantined_records(spark, data_dir, tmp_path, kind):
    expected_accepted = Counter()
    expected_quarantined = Counter()
    for export in read_input_rows(data_dir, "csv_exports"):
        if export["file_kind"] != kind:
            continue
        header_ok, records = parse_reference_export(export)
        for status, values in records if records or header_ok else [("refused", ())]:
            if status == "accepted":
                expected_accepted[export["file_id"], *values] += 1
            else:
                expected_quarantined[export["file_id"], status] += 1

    job = {
        "orders": ingestion.order_csv_ingest,
        "reviews": ingestion.review_csv_ingest,
    }[kind]
    assert (
        Counter(to_sorted_tuples(job(spark, data_dir, str(tmp_path))))
        == expected_accepted
    )
    quarantine_df = OutputFolder(spark, str(tmp_path)).read("quarantine")
    assert (
        Counter(to_sorted_tuples(quarantine_df.select("file_id", "reason")))
        == expected_quarantined
    )


def test_audit_accounts_for_every_record(spark, data_dir):
    expected = []
    for export in read_input_rows(data_dir, "csv_exports"):
        header_ok, records = parse_reference_export(export)
        counts = Counter(status for status, _ in records)
        file_info = (export["file_id"], export["file_kind"], header_ok)
        expected.append(
            (
                *file_info,
                len(records),
                *(counts[status] for status in VALIDATION_STATUSES),
            )
        )
    assert_rows(ingestion.csv_ingest_audit(spark, data_dir), sorted(expected))


def replay_order_changes(data_dir: str) -> list[tuple]:
    orders_by_id = {
        row["order_id"]: (*row.values(), None, "kept")
        for row in read_input_rows(data_dir, "market_orders")
    }
    initial_ids = set(orders_by_id)
    exports = (
        row
        for row in read_input_rows(data_dir, "csv_exports")
        if row["file_kind"] == "orders"
    )
    for export in sorted(exports, key=lambda row: (row["exported_at"], row["file_id"])):
        for status, values in parse_reference_export(export)[1]:
            if status == "accepted":
                change = "updated" if values[0] in initial_ids else "inserted"
                orders_by_id[values[0]] = (*values, export["file_id"], change)
    return [orders_by_id[key] for key in sorted(orders_by_id)]


def test_upsert_matches_sequential_replay_of_exports(spark, data_dir):
    assert_rows(
        ingestion.order_export_upsert(spark, data_dir), replay_order_changes(data_dir)
    )


def test_upsert_handles_out_of_order_and_duplicate_exports(spark, sample_dir, tmp_path):
    initial_orders = read_input_rows(sample_dir, "market_orders")
    newest_first = sorted(
        read_input_rows(sample_dir, "csv_exports"), key=lambda row: row["exported_at"]
    )[::-1]
    for batch_id, exports in enumerate(
        [newest_first[20:50], newest_first[:30], newest_first[40:]]
    ):
        batch_dir = write_tables(
            tmp_path / str(batch_id), market_orders=initial_orders, csv_exports=exports
        )
        orders_df = ingestion.order_export_upsert(
            spark, batch_dir, str(tmp_path / "orders")
        )
    assert_rows(orders_df, replay_order_changes(sample_dir))


def test_upsert_skips_processed_files_and_unchanged_buckets(spark, tiny_dir, tmp_path):
    initial_orders = read_input_rows(tiny_dir, "market_orders")
    output_dir = tmp_path / "orders"

    def upsert_batch(name: str, *order_ids: str) -> set[str]:
        exports = [
            (n, "orders", at("01-01"), f"{ORDER_HEADER}\n{key},,,,,,,")
            for n, key in enumerate(order_ids)
        ]
        batch_dir = write_tables(
            tmp_path / name, market_orders=initial_orders, csv_exports=exports
        )
        orders_df = ingestion.order_export_upsert(spark, batch_dir, str(output_dir))
        return {
            row.order_id for row in orders_df.filter("change = 'inserted'").collect()
        }

    assert upsert_batch("first", "a") == {"a"}
    n_buckets = len(list(output_dir.rglob("bucket=*")))
    assert (
        upsert_batch("second", "never parsed", "b")
        == upsert_batch("third", "a", "b")
        == {"a", "b"}
    )
    assert len(list(output_dir.rglob("bucket=*"))) == n_buckets + 1
    published_dir = OutputFolder(spark, str(output_dir)).latest().path
    assert (
        read_table(spark, published_dir, "market_orders").count()
        == len(initial_orders) + 2
    )


@pytest.mark.parametrize("exported", [(), ("o1", "new")])
def test_initial_upsert_writes_single_version(spark, tmp_path, exported):
    initial_orders = [{"order_id": f"o{i}"} for i in range(100)]
    exports = [
        (n, "orders", at("01-01"), f"{ORDER_HEADER}\n{key},,,,,,,")
        for n, key in enumerate(exported)
    ]
    batch_dir = write_tables(
        tmp_path / "in", market_orders=initial_orders, csv_exports=exports
    )
    output_dir = tmp_path / "orders"
    orders_df = ingestion.order_export_upsert(spark, batch_dir, str(output_dir))
    expected_changes = {order["order_id"]: "kept" for order in initial_orders} | dict(
        zip(exported, ("updated", "inserted"))
    )
    assert_rows(
        orders_df.select("order_id", "change"), sorted(expected_changes.items())
    )
    assert len(list(OutputFolder(spark, str(output_dir)).versions())) == 1


def test_multiline_csv_with_mixed_line_endings_is_parsed_in_parallel(
    spark, settings, tmp_path
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "2k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    states = [
        *generate_random_texts(3, 600),
        "RJ",
        "RJ",
        "NA",
        "NA",
        'one "long"\r\n\nfield, ' * 400,
    ]
    buffer = io.StringIO()
    buffer.write("seller_id,seller_state\n")
    for i, state in enumerate(states):
        field = (
            '"' + state.replace('"', '""') + '"'
            if re.search(r'[",\r\n]', state)
            else state
        )
        buffer.write(f"s{i},{field}" + ("\n", "\r\n")[i % 2])
    (tmp_path / "a.csv").write_bytes(buffer.getvalue().encode())
    (tmp_path / "b.csv").write_bytes(b'\r\nseller_id,"seller_state"\r\nlast,"S\nP"')
    loaded_df = read_csv(spark, str(tmp_path), "sellers")
    expected = [
        (f"s{i}", None if state in NULL_MARKERS else state)
        for i, state in enumerate(states)
    ]
    assert Counter(to_sorted_tuples(loaded_df)) == Counter(
        [*expected, ("last", "S\nP")]
    )
    assert len(loaded_df.inputFiles()) > 3


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_multiline_csv_scans_source_and_materialized_data_once_each(
    spark, settings, tmp_path, broadcast_bytes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    states = ['"S\nP"', *["RJ"] * 99] * 20
    text = "seller_id,seller_state\n" + "".join(
        f"s{i},{state}\n" for i, state in enumerate(states)
    )
    (tmp_path / "a.csv").write_text(text)
    stages = collect_stage_metrics(
        spark, lambda: read_csv(spark, str(tmp_path), "sellers").collect()
    )
    n_lines = text.count("\n")
    assert 2 * n_lines <= sum(stage.inputRecords() for stage in stages) < 2.1 * n_lines
    # Every line is shuffled once, and each of the 20 multiline records is regrouped once.
    assert sum(stage.shuffleWriteRecords() for stage in stages) < n_lines + 30


@pytest.mark.parametrize("split_bytes", ["16", "1m"])
def test_parses_multiline_headers_blank_lines_nulls_and_duplicates_at_any_split_size(
    spark, settings, tmp_path, split_bytes
):
    settings({"spark.sql.files.maxPartitionBytes": split_bytes})
    # Synthetic files with edge-case layouts.
    header = 'seller_id,"a\n\nnote",seller_state\n'
    duplicated_records = 's1,"x\ny","S\n\n""P""\n"\n,,\nNA,,"\n"\ns2,,RJ\n\n' * 2
    (tmp_path / "a.csv").write_bytes(
        ("\r\n" * 20 + header + duplicated_records + header).encode()
    )
    (tmp_path / "b.csv").write_text(header)
    (tmp_path / "c.csv").write_text("\n\n")
    expected = [("s1", 'S\n\n"P"\n'), (None, None), (None, "\n"), ("s2", "RJ")] * 2 + [
        ("seller_id", "seller_state")
    ]
    assert Counter(
        to_sorted_tuples(read_csv(spark, str(tmp_path), "sellers"))
    ) == Counter(expected)


def test_partitioned_materialize_avoids_sort_and_restores_session_config(spark):
    df = spark.range(1_000).selectExpr("id", "id % 2 = 0 AS a", "id % 3 = 0 AS b")
    (stage,) = collect_stage_metrics(
        spark, lambda: materialize(df, "parts", partition_by=["a", "b"])
    )
    assert (stage.outputRecords(), stage.peakExecutionMemory()) == (1_000, 0)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [('s1,"SP\ns2,RJ', "Unclosed quote"), ('s1,"S\nP",x', "3 fields")],
)
def test_malformed_multiline_record_raises(spark, tmp_path, rows, complaint):
    # The input is deliberately malformed.
    (tmp_path / "a.csv").write_text(f"seller_id,seller_state\n{rows}\n")
    with pytest.raises(PySparkException, match=complaint):
        read_csv(spark, str(tmp_path), "sellers").collect()


def test_unclosed_quote_error_includes_file_path(spark, tmp_path):
    # The second file is deliberately malformed.
    (tmp_path / "a.csv").write_text('seller_id,seller_state\ns1,"S\nP"\n')
    (tmp_path / "b.csv").write_text(
        'seller_id,seller_state\ns2,"R\nJ"\ns3,"MG\ns4,BA\n'
    )
    with pytest.raises(PySparkException, match=r"Unclosed quote in \S+/b\.csv"):
        read_csv(spark, str(tmp_path), "sellers").collect()


def test_csv_round_trip_preserves_free_text(spark, tmp_path):
    texts = [*generate_random_texts(2, 1_000), "long " * 20_000]
    timestamp = datetime(2018, 3, 11, 2, 30, 0, 1)
    rows = [(text, i, text, timestamp, None) for i, text in enumerate(texts)]
    write_csv(
        create_df(spark, [*rows, (None,) * 5], "order_reviews"),
        str(tmp_path / "reviews"),
    )
    loaded_df = read_csv(spark, str(tmp_path / "reviews"), "order_reviews")
    expected = [
        tuple(None if value in NULL_MARKERS else value for value in row)
        for row in (*rows, (None,) * 5)
    ]
    assert Counter(to_sorted_tuples(loaded_df)) == Counter(expected)


def test_csv_round_trip_preserves_numbers(spark, tmp_path):
    numbers = [-inf, -1e-320, 0.1 + 0.2, 1.7976931348623157e308, inf]
    rows = [(f"00{n}e1", "x", value) for n, value in enumerate([*numbers, nan])]
    write_csv(create_df(spark, rows, "products"), str(tmp_path / "products"))
    loaded_df = read_csv(spark, str(tmp_path / "products"), "products")
    assert to_sorted_tuples(loaded_df) == [*rows[:-1], ("005e1", "x", None)]


@pytest.mark.parametrize("city", ["x", '"two\nlines"'])
def test_columns_are_resolved_by_header_name(spark, tmp_path, city):
    text = f'\ufeffseller_state,city,seller_id\r\n"NA",{city}, s1\r\n\r\n'
    (tmp_path / "sellers.csv").write_bytes(text.encode())
    assert_rows(
        read_csv(spark, str(tmp_path / "sellers.csv"), "sellers"), [(" s1", None)]
    )


def test_integer_columns_accept_whole_floats_and_reject_fractions(spark, tmp_path):
    header = "order_id,payment_sequential,payment_installments,payment_value"
    (tmp_path / "whole.csv").write_text(f"{header}\no1,10.0,nan,inf\n")
    assert_rows(
        read_csv(spark, str(tmp_path / "whole.csv"), "order_payments"),
        [("o1", 10, None, inf)],
    )
    (tmp_path / "fraction.csv").write_text(f"{header}\no1,1.5,1,1\n")
    with pytest.raises(PySparkException, match="CAST_INVALID_INPUT"):
        read_csv(spark, str(tmp_path / "fraction.csv"), "order_payments").collect()


@pytest.mark.parametrize("state", ["SP", '"S\nP"'])
def test_header_mismatch_between_files_raises(spark, tmp_path, state):
    (tmp_path / "a.csv").write_text(f"seller_id,seller_state\ns1,{state}\n")
    (tmp_path / "b.csv").write_text("seller_state,seller_id\nRJ,s2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), "sellers").collect()


def test_missing_file_or_column_raises(spark, tmp_path):
    (tmp_path / "sellers.csv").write_text("seller_id,Seller_State\ns1,SP\n")
    with pytest.raises(MissingColumnError, match="seller_state"):
        read_csv(spark, str(tmp_path / "sellers.csv"), "sellers")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ingestion.load_csv_sources(spark, str(tmp_path))


def test_loaded_sources_feed_downstream_jobs(spark, tmp_path):
    tables = {**small_market.EDGE_CASE_TABLES, "sellers": []}
    file_names = {"market_orders": "sales_2018"}
    for name in MARKETPLACE_SCHEMAS:
        write_csv(
            create_df(spark, tables[name], name),
            csv_path(tmp_path / "csv", file_names.get(name, name)),
        )
    profile = to_sorted_tuples(
        ingestion.load_csv_sources(
            spark, str(tmp_path / "csv"), str(tmp_path / "out"), file_names
        )
    )

    assert len(profile) == 33
    assert ("sellers", "seller_id", 0, 0, 0, 0) in profile
    assert ("products", "product_weight_g", 8, 3, 5, None) in profile
    assert ("market_orders", "order_id", 17, 1, 16, 35) in profile
    published_dir = OutputFolder(spark, str(tmp_path / "out")).latest().path
    reference_dir = write_tables(tmp_path / "direct", **tables)
    assert_same_rows(
        orders.on_time_share(spark, published_dir),
        run_reference_query("on_time_share", reference_dir),
    )
