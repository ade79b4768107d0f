"""Run one job from the command line and write its result.

    spark-submit larder/cli.py nutrient_profile /data/dump --output /data/out/profile --format parquet
    spark-submit larder/cli.py nutrient_profile /data/dump --release 2023-04-20
    spark-submit larder/cli.py land_csv /downloads/release_csv_2023-04-20 --release 2023-04-20 --output /data/dump
    python -m larder.cli --list

The session comes from ``spark-submit`` (or a local one when run with plain
Python); the job reads ``<tables>/<table>.parquet`` and its result is written
to ``--output`` (Parquet by default, or CSV with a header).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from larder.plans import api, archives, catalog, measures, profile, quality, releases, tutorial
from larder.sinks.landing import land_csv_release
from larder.streaming import jobs as streaming

JOBS = {
    "nutrient_profile": profile.nutrient_profile,
    "nutrient_profile_by_unit": profile.nutrient_profile_by_unit,
    "nutrient_profile_bucketed": profile.nutrient_profile_bucketed,
    "nutrient_profile_rollup": profile.nutrient_profile_rollup,
    "nutrient_profile_all_releases": profile.nutrient_profile_all_releases,
    "category_ranking": profile.category_ranking,
    "sort_amount_desc": profile.sort_amount_desc,
    "amount_limit_flag": quality.amount_limit_flag,
    "amount_limit_quarantine": quality.amount_limit_quarantine,
    "food_key_quarantine": quality.food_key_quarantine,
    "food_nutrient_dedup": quality.food_nutrient_dedup,
    "orphan_fact_report": quality.orphan_fact_report,
    "table_row_counts": quality.table_row_counts,
    "ingredients_length_violations": quality.ingredients_length_violations,
    "macro_nutrient_pivot": measures.macro_nutrient_pivot,
    "macro_alike_foods": measures.macro_alike_foods,
    "macro_energy_check": measures.macro_energy_check,
    "energy_unit_consistency": measures.energy_unit_consistency,
    "nutrient_completeness": measures.nutrient_completeness,
    "nutrient_correlation": measures.nutrient_correlation,
    "category_nutrient_stats": measures.category_nutrient_stats,
    "category_median_approx": measures.category_median_approx,
    "release_span_medians": measures.release_span_medians,
    "top_foods_per_nutrient": measures.top_foods_per_nutrient,
    "nutrient_release_trend": measures.nutrient_release_trend,
    "category_outlier_foods": measures.category_outlier_foods,
    "serving_nutrient_facts": measures.serving_nutrient_facts,
    "brand_owner_catalog": catalog.brand_owner_catalog,
    "market_country_summary": catalog.market_country_summary,
    "serving_size_by_unit": catalog.serving_size_by_unit,
    "distinct_owners_approx": catalog.distinct_owners_approx,
    "category_coverage": catalog.category_coverage,
    "ingredient_token_counts": catalog.ingredient_token_counts,
    "near_duplicate_ingredients": catalog.near_duplicate_ingredients,
    "gtin_duplicate_groups": catalog.gtin_duplicate_groups,
    "product_reformulations": catalog.product_reformulations,
    "stratified_food_sample": catalog.stratified_food_sample,
    "limit_rows": catalog.limit_rows,
    "publication_lag": catalog.publication_lag,
    "missing_category_predict": catalog.missing_category_predict,
    "latest_food_snapshot": releases.latest_food_snapshot,
    "food_release_history": releases.food_release_history,
    "release_diff_foods": releases.release_diff_foods,
    "category_drift": releases.category_drift,
    "release_amount_revisions": releases.release_amount_revisions,
    "release_discover": releases.release_discover,
    "release_snapshot_land": releases.release_snapshot_land,
    "release_report_refresh": releases.release_report_refresh,
    "release_range_refresh": releases.release_range_refresh,
    "release_fetch_manifest": archives.release_fetch_manifest,
    "archive_to_report": archives.archive_to_report,
    "release_layout_report": archives.release_layout_report,
    "fetch_status_summary": api.fetch_status_summary,
    "chunk_coverage_check": api.chunk_coverage_check,
    "chunk_fetch_plan": api.chunk_fetch_plan,
    "payload_nutrients": api.payload_nutrients,
    "api_to_warehouse": api.api_to_warehouse,
    "api_dump_reconcile": api.api_dump_reconcile,
    "payload_release_match": api.payload_release_match,
    "payload_field_drift": api.payload_field_drift,
    "restaurant_type_counts": tutorial.restaurant_type_counts,
    "word_count": tutorial.word_count,
    "brewery_state_counts": tutorial.brewery_state_counts,
    "csv_scan_headerless": tutorial.csv_scan_headerless,
    "display_name": tutorial.display_name,
    "interval_midpoint": tutorial.interval_midpoint,
    "birth_rate_overlaps": tutorial.birth_rate_overlaps,
    "birth_rate_replicate": tutorial.birth_rate_replicate,
    "rebalance": tutorial.rebalance,
    "food_nutrient_stream_land": streaming.food_nutrient_stream_land,
    "payload_stream_normalize": streaming.payload_stream_normalize,
    "fetch_hourly_counts": streaming.fetch_hourly_counts,
    "nutrient_profile_incremental": streaming.nutrient_profile_incremental,
}


LAND_CSV = "land_csv"


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--output", help="where to write the result; printed when omitted")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--release", help="date of the release that the job takes (default: its own choice, mostly the latest)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in JOBS.items():
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {summary[0] if summary else ''}")
        print(f"{LAND_CSV}: Land the CSV files of a published release, in the tables folder, as tables under --output.")
        return 0
    if args.job not in (*JOBS, LAND_CSV) or not args.tables:
        parser.error("give a job from --list and the tables folder")
    if args.job == LAND_CSV:
        if not args.output:
            parser.error(f"{LAND_CSV} needs --output")
        land_csv_release(SparkSession.builder.appName("larder-land-csv").getOrCreate(), args.tables, args.output, args.release)
        return 0
    options = {"release": args.release} if args.release else {}
    if options.keys() - inspect.signature(JOBS[args.job]).parameters.keys():
        parser.error(f"{args.job} takes no release")
    spark = SparkSession.builder.appName(f"larder-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables, **options)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", "true").option("escape", '"').csv(args.output)
        else:
            writer.parquet(args.output)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
