"""Command-line runner for the file-based jobs.

    python -m lakelab.cli <job> <paths...> [--master local[8]]

Each job reads its input files and writes its output folders; see
``JOBS`` for the argument order of every job.
"""

from __future__ import annotations

import argparse

from lakelab.plans import climate, colours, comments, logs, pagecounts, samples, sensors, walks, weather
from lakelab.session import build_session

# job name -> (function, names of its path arguments)
JOBS = {
    "forum_averages": (comments.forum_averages_job, ["input_dir", "output_dir"]),
    "best_relative_author": (comments.best_relative_author_job, ["input_dir", "output_dir"]),
    "word_count": (comments.word_count_job, ["input_path", "output_dir"]),
    "daily_comment_counts": (comments.daily_comment_counts_job, ["input_dir", "output_dir"]),
    "hourly_top_pages": (pagecounts.hourly_top_pages_job, ["input_dir", "output_dir"]),
    "pagecounts_ingest": (pagecounts.pagecounts_ingest_job, ["input_dir", "output_dir"]),
    "observation_etl": (weather.observation_etl_job, ["input_dir", "output_dir"]),
    "monthly_precip_totals": (weather.monthly_precip_totals_job, ["input_path", "totals_out", "counts_out"]),
    "access_log_ingest": (logs.access_log_ingest_job, ["input_dir", "output_dir"]),
    "log_correlation": (logs.log_correlation_job, ["input_dir"]),
    "sysinfo_ingest": (sensors.sysinfo_ingest_job, ["input_path", "output_dir"]),
    "gpx_ingest": (walks.gpx_ingest_job, ["input_dir", "output_dir"]),
    "sensor_sync": (walks.sensor_sync_job, ["base_dir", "output_dir"]),
    "bin_report": (samples.bin_report_job, ["input_dir", "output_dir"]),
    "dataset_profile": (samples.dataset_profile_job, ["input_path"]),
    "colour_model_comparison": (colours.colour_model_comparison_job, ["base_dir", "image_path"]),
    "city_classifier": (climate.city_classifier_job, ["labelled_path", "unlabelled_path", "output_dir"]),
    "cluster_profile": (climate.cluster_profile_job, ["base_dir", "output_dir"]),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lakelab")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("paths", nargs="+")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    fn, names = JOBS[args.job]
    if len(args.paths) != len(names):
        parser.error(f"{args.job} takes {len(names)} paths: {' '.join(names)}")
    spark = build_session(f"lakelab-{args.job}", master=args.master)
    result = fn(spark, *args.paths)
    if args.job in ("dataset_profile", "cluster_profile"):
        result.show(truncate=False)


if __name__ == "__main__":
    main()
