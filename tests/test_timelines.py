import random
from datetime import UTC, datetime, timedelta

from pyspark.sql.functions import spark_partition_id

from medley.operators.ranking import SLICE_ROWS_SETTING
from medley.operators.timelines import attribute_clicks
from tests.comparison import assert_same_rows

EVENTS_SCHEMA = (
    "event_time timestamp, event_id bigint, action string, request_id bigint, candidate_id string,"
    " source string, slot int"
)


def test_attributes_clicks_of_skewed_request_correctly_across_partitions(
    frame, configure
):
    configure(
        {
            SLICE_ROWS_SETTING: "100",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = random.Random(0)
    base_time = datetime(2025, 3, 5, 12, tzinfo=UTC)
    window = timedelta(0, 60)
    offsets = {"view": (1, 2, 200), "click": (0, 1, 62, 63, 200, 230)}
    events = [
        (
            base_time + timedelta(seconds=rng.choice(offsets[action])),
            n,
            action,
            1,
            "song",
            "blend",
            1,
        )
        for n, action in enumerate(rng.choices(list(offsets), (1, 9), k=2_000))
    ]
    views = [(time, n) for time, n, action, *_ in events if action == "view"]

    def get_latest_view_id(clicked_at):
        views_in_window = (
            view for view in views if clicked_at - window <= view[0] <= clicked_at
        )
        return max(views_in_window, default=(None, None))[1]

    expected = [
        (n, get_latest_view_id(time))
        for time, n, action, *_ in events
        if action == "click"
    ]
    actual = attribute_clicks(frame(EVENTS_SCHEMA, events), window)
    actual = actual.select("click_id", "view_id", spark_partition_id()).collect()
    assert_same_rows([row[:2] for row in actual], expected)
    partition_ids = [row[2] for row in actual]
    assert max(map(partition_ids.count, set(partition_ids))) < len(actual) / 3
