from crosswind.analytics.feed_health import compute_site_coverage
from crosswind.analytics.street_names import suggest_sites
from tests.builders import table, traffic_row, make_traffic_df, make_weather_df
from tests.compare import collect_sorted_rows


def test_suggests_site_for_each_misspelling_type(spark):
    expected = {
        "OLD_MILL ": ("old_mill", "case_or_padding"),
        "old_mil": ("old_mill", "one_character"),
        "oldé_mill": ("old_mill", "one_character"),
        "óld_mill": ("old_mill", "one_character"),
        "old_mjll": ("old_mill", "one_character"),
        "old mill": ("old_mill", "one_character"),
        "old_mlil": ("old_mill", "swapped_characters"),
        "ld_millx": (None, None),
        "gate_12": ("gate_1", "other_number"),
        "gate_2": ("gate_1", "other_number"),
        "gat_1": ("gate_1", "one_character"),
        "old_ill": ("old_hill", "one_character"),
        "old_mill" + "_lane" * 80: ("old_mill", "added_suffix"),
        "old_millpond": (None, None),
        "": (None, None),
    }
    sites_df = table(
        spark,
        "sites",
        [{"street": "old_mill"}, {"street": "old_hill"}, {"street": "gate_1"}],
    )
    traffic_df = make_traffic_df(
        spark, [traffic_row(street=street) for street in [*expected, "old_mill", None]]
    )
    suggestions_df = suggest_sites(
        compute_site_coverage(sites_df, traffic_df, make_weather_df(spark, []))
    )
    assert {
        row[0]: row[1:]
        for row in collect_sorted_rows(suggestions_df, "street", "site", "match")
    } == expected
