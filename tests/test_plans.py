from laplake.plans import requests, resolve
from tests.support import make_feed_df, values


def test_edit_distance_counts_characters_and_ties_resolve_to_earlier_event(spark):
    event_names = ["Vélo", "Vélos", "Vél"]
    event_rows = [
        {"round_number": n, "event_name": name} for n, name in enumerate(event_names)
    ]
    request_rows = [
        {"event_name": name} for name in (" VÉLO ", "🏁🏁🏁", "🏁🏁🏁🏁", "", None)
    ]
    matched_df = resolve.closest_events(
        make_feed_df(spark, "requests", request_rows),
        make_feed_df(spark, "schedule", event_rows),
    )
    assert values(matched_df, "request_id", "matched_name", "edit_distance") == [
        (0, "Vélos", 1),
        (1, "Vél", 3),
        (2, None, None),
        (3, "Vél", 3),
        (4, None, None),
    ]
