"""Tests for strict parsing, quarantine jobs and the merged timeline. The malformed lines are synthetic."""

import gzip
import json
from dataclasses import replace
from pathlib import Path

from pyspark.sql import functions as F

from daytide import utc
from daytide.functions import records
from daytide.functions.times import iso_instant
from daytide.session import as_schema
from daytide.sources.zones import AUDIT, FLOW_DIALECT, FLOWS, SIGNIN
from daytide.streaming.quarantine import (
    QUARANTINE,
    csv_quarantine_job,
    json_quarantine_job,
)
from daytide.streaming.timeline import timeline_job
from tests.compare import to_multiset, to_tuples
from tests.stores import NOON, create_df, table, values

COMPLETE_JSON_RECORD = (
    '{"id":12,"time":"2024-03-01T12:00:00Z","actor":{"name":"a","role":null},'
    '"tags":["x",null],"status":200,"more":{"k":[1]}}'
)
HEADER = "start;src_ip;dst_ip;dst_port;bytes;verdict;note\n"


def parse_lines(spark, lines, parse_fn):
    df = create_df(spark, "line string", [(line,) for line in lines])
    return dict(to_tuples(df.select("line", parse_fn(F.col("line")))))


def parse_json_records(spark, lines, schema):
    return dict(
        to_tuples(
            records.with_json_record(
                create_df(spark, "line string", zip(lines)), schema
            )
        )
    )


def test_accepts_only_one_complete_json_object_per_line(spark):
    truncated = [
        COMPLETE_JSON_RECORD[:length] for length in range(len(COMPLETE_JSON_RECORD))
    ]
    invalid = [
        "[]",
        '[{"id":1}]',
        "1",
        '"x"',
        "null",
        '{"id":1} x',
        '{"id":1}{"id":2}',
        '{"id":1},{"id":2}',
        '{"id":1}]',
        '{"id":NaN}',
    ]
    valid = [
        COMPLETE_JSON_RECORD,
        COMPLETE_JSON_RECORD.replace('"', "'"),
        " {} ",
        '{"id":"x","actor":3,"tags":{}}',
    ]
    lines = [
        *truncated,
        *invalid,
        COMPLETE_JSON_RECORD.replace('"x",null', '"x",nll'),
        *valid,
    ]
    for schema in (AUDIT.schema, "id long", "tags array<int>, actor struct<name: int>"):
        actual = parse_json_records(spark, lines, as_schema(schema))
        assert {line for line, record in actual.items() if record is not None} == set(
            valid
        )
    actual = parse_lines(
        spark, lines, lambda line: records.json_field_types(line).isNotNull()
    )
    assert {line for line, is_object in actual.items() if is_object} == set(valid)


def test_files_are_projected_onto_the_declared_schema(spark, landing, far_session_zone):
    lines = [
        COMPLETE_JSON_RECORD,
        '{"id":"none","time":"2024-03-01T12:00:00","actor":null,"tags":[],"ID":5,"status":3000000000}',
        "{'id':1.5,'time':1709294400,'actor':{},'status':7}",
        "  ",
        '{"id":3,"time":"2024-03-01T1',
    ]
    landing.put("audit/a/2024/03/01/f", "\n".join(lines))
    df = (
        AUDIT.source(landing.root)
        .read(spark, NOON)
        .select("id", "time", "actor", "tags", "status")
    )
    expected = [
        (12, NOON, ("a", None), ("x", None), 200),
        (None, None, None, (), None),
        (None, None, (None, None), None, 7),
    ]
    assert to_multiset(df) == to_multiset([*expected, (None,) * 5])


def test_number_in_string_field_preserves_original_text(spark):
    schema = as_schema(
        "a string, n double, s struct<`b.c`: string, k: int>, l array<string>, m map<string, string>"
    )
    expected = {
        '{"a": 12.50, "n": 12.50}': ("12.50", 12.5, None, None, None),
        """{'a': '"x": 1.50', "s": {"b.c": 1e3, "k": 7}, "n": "x"}""": (
            '"x": 1.50',
            None,
            ("1e3", 7),
            None,
            None,
        ),
        '{"l": [-0, "1.50", null, 1E999], "a": "\\" 2.0"}': (
            '" 2.0',
            None,
            None,
            ("-0", "1.50", None, "1E999"),
            None,
        ),
        '{"a": {"k": [0.10, "2", true]}, "m": {"7": 2.00}}': (
            '{"k":[0.10,"2",true]}',
            *[None] * 3,
            (("7", "2.00"),),
        ),
        '{"a": 12.50': None,
    }
    assert parse_json_records(spark, expected, schema) == expected


def test_records_in_json_envelope_are_numbered_and_parsed_individually(spark, landing):
    elements = [
        COMPLETE_JSON_RECORD,
        "{'id': 'none', 'status': 7, 'actor': 3}",
        "null",
        '{"ID": 5, "time": "2024-03-01T12:00:00"}',
    ]
    for name, payload in {
        "f[1].json.gz": ",\n".join(elements),
        "empty.json.gz": "",
    }.items():
        landing.put(path := f"audit/a/2024/03/01/{name}", "")
        Path(landing.root, path).write_bytes(
            gzip.compress(f'{{"page": 1, "Re.cords": [\n{payload}\n]}}'.encode())
        )
    df = (
        AUDIT.source(landing.root)
        .with_options(recordsField="Re.cords")
        .read(spark, NOON)
    )
    assert to_multiset(
        df.select("record_no", "id", "time", "actor.name", "status")
    ) == to_multiset(
        [
            (1, 12, NOON, "a", 200),
            (2, None, None, None, 7),
            (3, *[None] * 4),
            (4, *[None] * 4),
        ]
    )


def test_iso_instant_requires_time_zone(spark, far_session_zone):
    valid = [
        "2024-03-01T12:00:00Z",
        "2024-03-01T14:00:00.000+02:00",
        "2024-03-01T06:30-0530",
        "2024-03-01T13:00:00+01",
    ]
    invalid = [
        "2024-03-01T12:00:00",
        "2024-03-01",
        "2024-02-30T12:00:00Z",
        "2024-03-01 12:00:00Z",
        "2024-03-01T12:00:00Z\n",
        "now",
    ]
    assert parse_lines(spark, valid + invalid, iso_instant) == dict.fromkeys(
        valid, NOON
    ) | dict.fromkeys(invalid)


def test_json_field_types_match_stdlib_parser(spark):
    type_names = {
        str: "string",
        bool: "boolean",
        int: "number",
        float: "number",
        dict: "object",
        list: "array",
        type(None): "null",
    }
    lines = [
        COMPLETE_JSON_RECORD,
        '{"a":"1","b":"true","c":"{","d":-1e3,"e":false,"":"","s":"it\'s \\"quoted\\" \\\\"}',
        '{"twice":1,"other":{"k":1,"k":2},"twice":"last"}',
        json.dumps({"long": 'x"' * 50_000, "größe": None}),
    ]
    expected = {
        line: {
            (key, type_names[type(value)]) for key, value in json.loads(line).items()
        }
        for line in lines
    }
    expected["{'a':'say \"hi\"','b':1}"] = {("a", "string"), ("b", "number")}
    actual = parse_lines(spark, expected, records.json_field_types)
    assert {line: sorted(types) for line, types in actual.items()} == {
        line: sorted(types) for line, types in expected.items()
    }


def test_csv_field_count_ignores_quoted_delimiters(spark):
    lines = ['a;"b;""c""";', " a ;;x", "a;b", "a;b;c;", '"a;b";c', ""]
    parsed_df = records.parse_csv_records(
        create_df(spark, "line string", [(line,) for line in lines]),
        ["x", "y", "z"],
        FLOW_DIALECT,
    )
    assert to_multiset(parsed_df) == to_multiset(
        [("a", 'b;"c"', None), (" a ", None, "x")]
    )
    assert values(parsed_df, "x") == [" a ", "a"]


def test_json_lines_are_routed_to_output_or_quarantined_with_first_error(
    spark, landing
):
    time = '"time":"2024-03-01T12:00:00Z"'
    rejected = {
        "restarting ": "malformed",
        '{"id":"1","time":"soon"}': "bad_id",
        f'{{"id":9223372036854775808,{time}}}': "bad_id",
        '{"id":1,"time":"soon","status":"n/a"}': "bad_time",
        f'{{"id":1,{time},"status":"200"}}': "bad_status",
        f'{{"id":1,{time},"status":2147483648}}': "bad_status",
    }
    accepted = [
        f'{{"id":1,{time}}}',
        f'{{"id":2,{time},"status":null,"tags":7}}',
        COMPLETE_JSON_RECORD,
    ]
    landing.put(
        "audit/a/2024/03/01/f", "\n".join([*rejected, "restarting ", " ", *accepted])
    )
    job = json_quarantine_job(
        spark,
        AUDIT.source(landing.root),
        landing.output,
        landing.checkpoint,
        ["id", "time"],
        ["status"],
        landing.clock,
    )
    job.run()
    replace(job).run()
    assert to_multiset(job.output(QUARANTINE).select("line", "reason")) == to_multiset(
        [*rejected.items(), ("restarting ", "malformed")]
    )
    assert to_multiset(job.output().select("id", "time", "status")) == to_multiset(
        [(1, NOON, None), (2, NOON, None), (12, NOON, 200)]
    )


def test_csv_lines_are_routed_to_output_or_quarantined(spark, landing):
    rejected = [
        "1;a;b",
        "1;a;b;2;3;v;n;extra",
        "-;a;b;2;3;v;n",
        "1;a;b;2147483648;3;v;n",
        " 1;a;b;2;3;v;" + "n" * 20_000,
    ]
    landing.put(
        "flows/a/dt=20240301/f",
        HEADER + "\n".join(['1; A ;;2;;v;"x;""y"""', "", ";;;;;;", *rejected]) + "\n",
    )
    landing.put("flows/a/dt=20240301/only-header[1]", HEADER)
    job = csv_quarantine_job(
        spark,
        FLOWS.source(landing.root),
        landing.output,
        landing.checkpoint,
        landing.clock,
    )
    job.run()
    valid_df = job.output().select(*as_schema(FLOWS.schema).names)
    assert to_multiset(valid_df) == to_multiset(
        [(1, " A ", None, 2, None, "v", 'x;"y"'), (None,) * 7]
    )
    assert values(job.output(QUARANTINE), "line") == sorted(rejected)


def test_three_zones_merge_into_one_timeline(spark, landing):
    old_event_time = utc("2020-01-01 00:00")
    epoch = int(NOON.timestamp())
    landing.put(
        "signin/s/2024/03/01/f",
        table(
            SIGNIN.schema,
            [{"event_time": old_event_time, "src_ip": "", "outcome": "SUCCESS"}, {}],
        ),
    )
    landing.put(
        "audit/a/2024/02/29/f",
        '{"id":"x","time":"2024-03-01T12:00:00Z","action":"Read ","src_ip":"ip"}\n{"time":"?"}\n',
    )
    flow_lines = [
        f"{epoch};ip;;port;-;DENY;",
        f"{epoch};ip;d;1;2;allow",
        f"{epoch};ip;d;1;2;allow;;extra",
        ";ip;d;1;2;allow;",
        f"{2**62};;;;;;",
    ]
    landing.put("flows/f/dt=20240301/f", HEADER + "\n".join(flow_lines))
    job = timeline_job(
        spark, landing.root, landing.output, landing.checkpoint, clock=landing.clock
    )
    job.run()
    expected = [
        ("signin", "s", old_event_time, None, "success"),
        ("audit", "a", NOON, "ip", "read "),
        ("flows", "f", NOON, "ip", "deny"),
    ]
    assert to_multiset(
        job.output().select("zone", "tenant", "event_time", "src_ip", "activity")
    ) == to_multiset(expected)
