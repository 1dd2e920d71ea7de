"""Tests that batch reads, file listings and streaming reads of a date window all return the same files."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from daytide import (
    NO_AGE_LIMIT,
    CustomPaths,
    FileSource,
    FolderSink,
    IngestJob,
    TableSink,
    dated_files,
    utc,
)
from daytide.operators.volume import daily_volumes, file_volumes, zone_volumes
from daytide.sources.globs import join_patterns, may_overlap
from tests.compare import to_multiset, to_tuples
from tests.stores import NOON, PATH_TEMPLATE, LandingZone, create_df, table, values

PLAIN_NAMES = (
    "plain",
    "with space",
    "100%",
    "%41",
    "a+b",
    "k=v",
    "größe-接続",
    "n" * 200,
)
GLOB_CHAR_NAMES = ("a[1]", "b[2]", "{x,y}", "why?", "st*r")
HIDDEN_NAMES = ("_hidden", ".hidden", "_k=v", "_h[1]", "half._COPYING_")
NESTED_NAMES = ("05/nested", "05/nested[1]", "05/retry/deep", "sub[1]/nested")


def run_streaming_ingest(spark, landing, source):
    job = IngestJob(
        spark,
        source,
        FolderSink(landing.output),
        landing.checkpoint,
        clock=landing.clock,
    )
    job.run()
    return job.output()


def assert_all_readers_find_paths(spark, landing, source, paths):
    """Assert that every read method returns each path exactly once. Assumes one row per file."""
    assert values(source.files(spark, NOON), "path") == sorted(paths)
    assert values(source.read(spark, NOON), "path") == sorted(paths)
    assert values(run_streaming_ingest(spark, landing, source), "path") == sorted(paths)
    glob_source = source.with_options(maxFileAge=NO_AGE_LIMIT)
    assert values(
        run_streaming_ingest(
            spark, LandingZone(landing.folder / "by-glob"), glob_source
        ),
        "path",
    ) == sorted(paths)


def test_batch_read_loads_window_ending_on_given_date_and_infers_schema(spark, landing):
    for day in (28, 29, 30, 31):
        landing.put(
            f"2021/12/{day}/one.json", f'{{"day": "2021-12-{day}", "note": "x"}}'
        )
    source = dated_files(landing.root + "/{YYYY}/{MM}/{DD}", "json", file_columns=False)
    assert to_multiset(source.read(spark, date(2021, 12, 30))) == to_multiset(
        [("2021-12-29", "x"), ("2021-12-30", "x")]
    )


def test_schema_hints_override_types_and_add_missing_fields(spark, landing):
    landing.put("logs/a/2024/03/01/f", '{"time": 12.50, "extra": [1]}\nnot json\n')
    source = dated_files(
        PATH_TEMPLATE,
        "json",
        root=landing.root,
        options={"oneObjectPerLine": True, "mode": "DROPMALFORMED"},
    )
    df = source.read(spark, NOON, hints="time string, region string")
    assert to_tuples(df.select("extra", "time", "region")) == [((1,), "12.50", None)]


@pytest.mark.parametrize("schema", ["id long", None])
def test_empty_window_returns_no_rows_and_creates_no_directories(
    spark, landing, schema
):
    source = replace(landing.source(), schema=schema)
    assert (
        source.read(spark, NOON, hints="id long")
        .select("id", "path", "path_date")
        .count()
        == 0
    )
    assert source.files(spark, NOON).count() == 0
    assert not (landing.folder / "store").exists()


def test_files_with_special_char_names_are_read_once_with_paths_preserved(
    spark, landing
):
    paths = [
        landing.put_ids("03/01", name, 1) for name in PLAIN_NAMES + GLOB_CHAR_NAMES
    ]
    for name in HIDDEN_NAMES + NESTED_NAMES:
        landing.put_ids("03/01", name, 2)
    landing.put_ids("02/28", "too-old", 3)
    landing.put_ids("03/02", "future", 3)
    landing.put_ids("3/1", "unpadded", 3)
    assert_all_readers_find_paths(spark, landing, landing.source(), paths)
    assert values(landing.source().read_files(spark, paths), "path") == sorted(paths)


def test_empty_file_with_glob_char_name_causes_no_duplicates(spark, landing):
    landing.put_ids("03/01", "empty[1]")
    landing.put_ids("03/01", "full", 1)
    assert values(run_streaming_ingest(spark, landing, landing.source())) == [1]


def test_files_with_glob_char_names_can_be_skipped(spark, landing):
    landing.put_ids("03/01", "odd[1]", 1)
    landing.put_ids("03/01", "plain", 2)
    with pytest.warns(UserWarning, match="never read"):
        assert values(
            run_streaming_ingest(spark, landing, landing.source(readOddNames=False))
        ) == [2]


@pytest.mark.parametrize(
    ("sink_type", "age"),
    [(FolderSink, None), (TableSink, None), (TableSink, NO_AGE_LIMIT)],
)
def test_special_directory_names_cause_no_stream_failures_or_duplicates(
    spark, landing, sink_type, age
):
    source = landing.source(maxFileAge=age)
    for i, day in enumerate(("02/29", "03/01")):
        landing.put_ids(day, "f", i)
        landing.put_ids(day, "f", 10 + i, tenant="t[1]")
        landing.put_ids(day, "g[1]", 20 + i, tenant="t[1]")
        landing.put_ids(day, f"hour={i}/f", 99)
        job = IngestJob(
            spark,
            source,
            sink_type(landing.output),
            landing.checkpoint,
            clock=landing.clock,
        )
        job.run()
    assert (
        values(job.output())
        == values(landing.source().read(spark, NOON))
        == [0, 1, 10, 11, 20, 21]
    )


@pytest.mark.parametrize(
    ("template", "listed", "unlisted"),
    [
        (
            "f/dt={YYYY}{MM}{DD}/",
            ["f/dt=20240229/a", "f/dt=20240301/b[1]"],
            ["f/dt=2024031/a", "f/dt=20240228/a"],
        ),
        ("{DD}-{MM}-{YYYY}", ["29-02-2024/a", "01-03-2024"], ["02-03-2024/a"]),
        (
            "s/{YYYY}/x-{YYYY}-{MM}-{DD}-*.log",
            ["s/2024/x-2024-03-01-.log", "s/2024/x-2024-02-29-a[1].log"],
            ["s/2024/x-2024-03-01-a.log.tmp"],
        ),
        (
            "{o0*,o?1}/{YYYY}{MM}{DD}",
            ["o01/20240301/a", "o0/20240229/a", "o11/20240301/a"],
            ["O01/20240301/a", "o0/x/20240301/a"],
        ),
        ("**/{YYYY}{MM}{DD}", ["a/20240301/f"], ["a/b/20240301/f"]),
        (
            "{a/x,a/*}/{YYYY}{MM}{DD}",
            ["a/x/20240301/f", "a/y/20240301/f[1]"],
            ["b/x/20240301/f"],
        ),
        (
            "a,b/*{YYYY}{MM}{DD}*",
            ["a,b/20240229-20240301", "a,b/x20240301"],
            ["a,b/20240302"],
        ),
    ],
)
def test_path_templates_match_expected_files(
    spark, landing, template, listed, unlisted
):
    for path in (*listed, *unlisted):
        landing.put(path, "{}\n")
    assert_all_readers_find_paths(
        spark,
        landing,
        dated_files(template, "json", "id long", root=landing.root),
        listed,
    )


def test_file_matching_multiple_patterns_is_read_once(spark, landing):
    expected_paths = [
        "t/a/d/f.json",
        "t/a/d/g[1].json",
        "t/a/d/h.txt",
        "t/b/d/f.json",
        "t/a/d/05/f.json",
    ]
    for path in (*expected_paths, "t/b/d/h.txt", "t/a/d/05/x/f.json"):
        landing.put(path, "{}\n")
    scheme = CustomPaths(
        lambda at: [
            "t/a/d",
            "t/*/d/*.json",
            "t/{a,c}/d",
            "t/a/d/0?",
            "t/a/*",
            "absent/*",
        ]
    )
    assert_all_readers_find_paths(
        spark,
        landing,
        FileSource(landing.root, scheme, "json", "id long"),
        expected_paths,
    )


def test_daily_patterns_from_same_template_do_not_overlap():
    assert not may_overlap(
        [pattern.split("/") for pattern in ("a/*/02/29", "a/*/03/01", "a/*/03/x-1-*")]
    )
    assert may_overlap([["a", "*"], ["a", "b"]]) and may_overlap([["a"], ["a", "b"]])


def test_glob_includes_only_directories_in_window(spark, landing):
    assert (
        landing.source()
        .glob(spark, NOON)
        .endswith("/store/{logs/*/2024/02/29/,logs/*/2024/03/01/}")
    )
    assert (
        join_patterns("/r", [f"m/{day}" for day in range(8)])
        == "/r/{m/{0,1,2,3,4,5,6,7}/}"
    )


def test_path_glob_filter_with_recursive_file_lookup(spark, landing):
    depths = {"a.json": 0, "b[1].json": 0, "05/c.json": 1, "hour=6/retry/d[1].json": 2}
    for name in (
        *depths,
        "a.json.tmp",
        "A.JSON",
        "_e.json",
        "_k=v.json",
        ".x/f.json",
        "05/_t/g.json",
        "_k=v/h.json",
    ):
        landing.put_ids("03/01", name, 1)
    source = landing.source(pathGlobFilter="*.json", recursiveFileLookup=True)
    expected = {f"logs/a/2024/03/01/{name}": depth for name, depth in depths.items()}
    assert_all_readers_find_paths(spark, landing, source, expected)
    assert (
        dict(to_tuples(source.files(spark, NOON).select("path", "depth"))) == expected
    )


def test_base_path_enables_partition_discovery(spark, landing):
    landing.put("dt=20240229/f", '{"id": 1}')
    landing.put("dt=20240301/f", '{"id": 2}')
    source = dated_files(
        "dt={YYYY}{MM}{DD}",
        "json",
        "id long",
        root=landing.root,
        options={"basePath": landing.root},
    )
    assert to_multiset(source.read(spark, NOON).select("id", "dt")) == to_multiset(
        [(1, 20240229), (2, 20240301)]
    )


def test_batch_read_ignores_partition_style_subdirectory(spark, landing):
    landing.put_ids("02/29", "f", 1)
    landing.put_ids("03/01", "hour=5/f", 2)
    assert values(landing.source().read(spark, NOON)) == [1]


@pytest.mark.parametrize(
    ("file_format", "options"),
    [
        ("parquet", {}),
        ("orc", {}),
        ("json", {}),
        ("xml", {"rowTag": "event"}),
        ("csv", {"header": True, "sep": ";"}),
    ],
)
def test_file_formats_round_trip(spark, landing, file_format, options):
    is_flat = file_format in ("csv", "xml")
    schema = "id long, at timestamp, text string" + (
        "" if is_flat else ", client struct<app: string>, tags array<string>"
    )
    df = create_df(
        spark,
        schema,
        [
            (1, utc("2024-03-01 10:00:00.123456"), 'é;"<&>', {"app": None}, []),
            (2, None, None, None, None),
        ],
    )
    sink_options = FolderSink("", options=options).all_options()
    df.write.format(file_format).options(**sink_options, ignoreNullFields=False).save(
        f"{landing.root}/logs/a/2024/03/01"
    )
    source = dated_files(
        PATH_TEMPLATE,
        file_format,
        schema,
        root=landing.root,
        options=options,
        file_columns=False,
    )
    assert to_multiset(run_streaming_ingest(spark, landing, source)) == to_multiset(df)


def test_text_lines_are_read_unchanged(spark, landing):
    lines = ["\tindented ", "", "größe", "größe", "x" * 100_000, ""]
    landing.put("logs/a/2024/03/01/f", "".join(line + "\n" for line in lines))
    assert values(
        run_streaming_ingest(spark, landing, landing.source().as_lines()), "line"
    ) == sorted(lines)


def test_stream_requires_schema(spark, landing):
    with pytest.raises(ValueError, match="declared schema"):
        IngestJob(
            spark,
            replace(landing.source(), schema=None),
            TableSink(landing.output),
            landing.checkpoint,
        )


@pytest.mark.parametrize("strict", [False, True])
def test_field_colliding_with_file_metadata_column_is_renamed(spark, landing, strict):
    landing.put("logs/a/2024/03/01/f", '{"path": "/index", "a.b": 1}\n')
    source = replace(
        landing.source(oneObjectPerLine=strict), schema="path string, `a.b` int"
    )
    assert to_tuples(
        source.read(spark, NOON).select("record_path", "`a.b`", "path")
    ) == [("/index", 1, "logs/a/2024/03/01/f")]


def test_parquet_scan_uses_predicate_pushdown_and_column_pruning(spark, landing):
    schema = "id long, outcome string, unused string"
    landing.put("logs/a/2024/03/01/f", table(schema, [(1, "failure", "x")]))
    df = dated_files(PATH_TEMPLATE, "parquet", schema, root=landing.root).read(
        spark, NOON
    )
    plan = (
        df.filter(F.col("outcome") == "failure")
        .select("id", "path_date")
        ._jdf.queryExecution()
        .explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
                "formatted"
            )
        )
    )
    assert (
        "EqualTo(outcome,failure)" in plan
        and "struct<id:bigint,outcome:string>" in plan
        and "Python" not in plan
    )


def test_volumes_include_empty_files_and_missing_days(spark, landing, far_session_zone):
    empty_path = landing.put_ids("03/01", "empty")
    data_path = landing.put_ids("02/28", "full", 1, 1, 2)
    source = landing.source(days=3)
    assert dict(
        to_tuples(file_volumes(spark, source, NOON).select("path", "n_rows"))
    ) == {empty_path: 0, data_path: 3}
    expected_daily = [
        (3, date(2024, 2, 28), 1, 3),
        (3, date(2024, 2, 29), 0, 0),
        (3, date(2024, 3, 1), 1, 0),
        (1, date(2024, 3, 1), 1, 0),
    ]
    assert to_multiset(daily_volumes(spark, source, NOON, [1, 3])) == to_multiset(
        expected_daily
    )
    zone_df = zone_volumes(
        spark, landing.source(), utc("2024-03-01 10:30"), ["-11:00", "Asia/Tokyo"]
    )
    assert to_multiset(zone_df.select("time_zone", "path")) == to_multiset(
        [("-11:00", data_path), ("Asia/Tokyo", empty_path)]
    )
    with pytest.raises(ValueError, match="at least 1"):
        daily_volumes(spark, source, NOON, [2, 0])


@pytest.mark.parametrize(
    "file_format, text", [("json", '{{"id": {}}}\n'), ("csv", "id\n{}\n")]
)
def test_schema_inference_does_not_rescan_files_with_glob_char_names(
    spark, landing, file_format, text
):
    for record_id in range(12):
        landing.put(f"logs/a/2024/03/01/part[{record_id}]", text.format(record_id))
    source = dated_files(
        PATH_TEMPLATE,
        file_format,
        root=landing.root,
        options={"header": True, "inferSchema": True},
    )
    hadoop_fs = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem")
    hadoop_fs.clearStatistics()
    df = source.read(spark, NOON)
    bytes_read = sum(stats.getBytesRead() for stats in hadoop_fs.getAllStatistics())
    assert 0 < bytes_read <= 3 * 12 * len(text.format(11))
    assert values(df) == list(range(12))
