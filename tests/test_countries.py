import csv
import json
from eventatlas.jobs.countries import (
    SAMPLE_PALETTE,
    publish_country_dashboards,
    run_countries,
)
from tests.support.archives import (
    make_archive_row,
    make_shape_record,
    make_shapefile_zip,
)
from tests.support.rows import (
    assert_same_rows,
    make_news_row,
    rectangle,
    write_tables,
)


def make_country_record(country_code, district_code, rings):
    attributes, _ = make_shape_record(district_code, rings)
    return attributes | {"ADM0_PCODE": country_code}, rings


def test_events_match_only_current_boundaries_of_their_country(spark, tmp_path):
    current_records = [
        make_country_record("XX", code, [rectangle(n, 0, n + 1, 1)])
        for n, code in enumerate("ABC")
    ]
    archives = [
        make_archive_row(
            1,
            make_shapefile_zip(
                [make_country_record("XX", "old", [rectangle(0, 0, 9, 9)])]
            ),
        ),
        make_archive_row(2, make_shapefile_zip(current_records), year=2024),
        make_archive_row(3, None, year=2025),
        make_archive_row(
            4,
            make_shapefile_zip(
                [make_country_record("YY", "Y", [rectangle(0, 0, 9, 9)])]
            ),
            "other",
        ),
    ]
    events = [
        make_news_row(n, n + 0.5, nummentions=9 - n, actiongeo_countrycode="XX")
        for n in range(4)
    ]
    events[0]["sqldate"] = 20250101
    input_dir = write_tables(
        tmp_path, news_events=[*events, make_news_row(9)], boundary_archives=archives
    )
    expected = [
        ("XX", "A", "District A", "Province", 1, 90.0, None, None, SAMPLE_PALETTE[0]),
        ("XX", "B", "District B", "Province", 1, 80.0, 80.0, 0.0, SAMPLE_PALETTE[1]),
        ("XX", "C", "District C", "Province", 1, 70.0, 70.0, 0.0, SAMPLE_PALETTE[2]),
        ("XX", "UNKNOWN", "Unknown", "Unknown", 1, 60.0, 60.0, 0.0, SAMPLE_PALETTE[0]),
    ]
    assert_same_rows(publish_country_dashboards(spark, input_dir), expected)
