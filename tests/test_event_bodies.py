"""Why event bodies are rejected."""

from civicgrid.streaming.score_events import decode, rejects, with_reason


def test_reasons(spark):
    bodies = {
        '{"pm25_level": 1}': None,
        ' {"district": "a", "pm25_level": "2.5", "pm10_level": null}\n': None,
        '{"pm25_level": 1} trailing': "not_json",
        '{"pm25_level": 1}{}': "not_json",
        '{"pm25_level": 1}, {"pm25_level": 1}': "not_json",
        '{"pm25_level": 1, "pm25_level": 2}': "not_json",
        '{"pm25_level": 1': "not_json",
        "[1]": "not_object",
        "{}": "empty",
        "": "empty",
        '{"pm25_level": "high"}': "bad_feature",
    }
    rows = with_reason(spark.createDataFrame([(b,) for b in bodies], "body string")).collect()
    assert {r.body: r.reason for r in rows} == bodies


def test_bodies_are_parsed_once_for_all_features(spark, capsys):
    events = spark.createDataFrame([(1, None, "s", '{"pm25_level": 1}')], "event_id bigint, received_at timestamp, source string, body string")
    decode(events).explain()
    # Once to leave out rejected events, and once for all columns.
    assert 1 <= capsys.readouterr().out.count("parseJson") <= 2


def test_leaving_out_rejected_events_parses_no_body_again(spark, capsys):
    events = spark.createDataFrame([(1, None, "s", '{"pm25_level": 1}')], "event_id bigint, received_at timestamp, source string, body string")
    for read in (decode, rejects):
        read(events).explain()
        assert capsys.readouterr().out.count("parseJson") == 1


def test_values_sent_as_text_or_of_other_kinds(spark):
    # Made-up bodies with odd values.
    bodies = ['{"pm25_level": " 3 "}', '{"pm25_level": 2.0, "district": 5}', '{"pm25_level": true}', '{"pm25_level": {"a": 1}}', '{"PM25_LEVEL": "x"}']
    events = spark.createDataFrame([(i, None, "s", b) for i, b in enumerate(bodies)], "event_id bigint, received_at timestamp, source string, body string")
    got = {r.event_id: (r.pm25_level, r.district, r["__sent_pm25"]) for r in decode(events).collect()}
    assert got == {0: (3.0, "Unknown", " 3 "), 1: (2.0, "5", "2.0"), 4: (0.0, "Unknown", "None")}
    assert {r.event_id: r.reason for r in rejects(events).collect()} == {2: "bad_feature", 3: "bad_feature"}
