"""One damaged record gives NULLs and stops nothing. All bodies here are made up for the test."""

import datetime as dt

from sensorframe.sources.forecasts import flatten_flat, flatten_nested
from sensorframe.sources.logger import decode_readings


def test_responses_with_too_many_nodes_and_huge_steps(spark):
    day = dt.datetime(2024, 10, 1)
    node = '<node><v t="20241001T00:00:00">1</v><v t="+300">2</v></node>'
    steps = ["9223372036854775807", "9223372036854775807", "99999999999999999999", "4000000000"]
    huge = "<node>" + '<v t="20241001T00:00:00">1</v>' + "".join(f'<v t="+{s}">2</v>' for s in steps) + "</node>"
    bodies = [f"<response>{node * 26}</response>", f"<response>{huge}{node}</response>"]
    responses = spark.createDataFrame([(i, "l", day, day, b) for i, b in enumerate(bodies)],
                                      "response_id long, logger string, requested_at timestamp, window_start timestamp, body string")
    found = decode_readings(responses).collect()
    assert sum(r.response_id == 0 for r in found) == 52 and {r.position for r in found if r.channel is None} == {24, 25}
    assert [r.ts is None for r in sorted(found, key=lambda r: r.idx) if (r.response_id, r.position) == (1, 0)] == [False, True, True, True, True]
    assert all(r.ts for r in found if (r.response_id, r.position) == (1, 1))


def test_forecast_entries_with_impossible_times(spark):
    seconds = [1727740800, 9223372036854775807, -9223372036854775808, 253402300800]
    flat = '{"hourly": [' + ", ".join(f'{{"dt": {s}, "temp": 1}}' for s in seconds) + "]}"
    nested = "[" + ", ".join(f'{{"EpochDateTime": {s}}}' for s in seconds) + "]"
    kind = "response_id long, site string, fetched_at timestamp, body string"
    for flatten, body in ((flatten_flat, flat), (flatten_nested, nested)):
        found = flatten(spark.createDataFrame([(1, "s", dt.datetime(2024, 10, 1), body)], kind)).collect()
        assert [r.timestamp for r in sorted(found, key=lambda r: r.idx)] == [dt.datetime(2024, 10, 1), None, None, None]
