"""Run a job from the command line (for example under spark-submit).

    python -m tributary balances /data/topics /data/tables
    python -m tributary balance-stream /data/topics /data/tables --checkpoint /shared/ckpt/balances

Batch jobs read a folder of topic dumps and write their tables under the
output folder. Stream jobs process what the input holds under the given
checkpoint and stop; run them again to continue.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from .plans import balances, customers, files, network, preferences, words
from .plans.streams import topic_log_stream
from .session import use_utc
from .streaming import jobs

BATCH_JOBS = {
    "balances": balances.run_balance_job,
    "balance-export": balances.run_balance_export,
    "transfer-publish": balances.run_transfer_publish,
    "preferences": preferences.run_preference_job,
    "words": words.run_word_jobs,
    "netmask": network.run_netmask_job,
    "join": customers.run_join_job,
    "windows": files.run_windowed_jobs,
}

STREAM_JOBS = {
    "balance-stream": ("fund_transfers", jobs.run_balance_stream),
    "preference-stream": ("color_votes", jobs.run_preference_stream),
    "word-count-stream": ("text_lines", jobs.run_word_count_stream),
    "word-fold-stream": ("text_lines", jobs.run_word_fold_stream),
    "netmask-stream": ("net_configs", jobs.run_netmask_stream),
    "tumbling-stream": ("file_events", jobs.run_tumbling_stream),
    "hopping-stream": ("file_events", jobs.run_hopping_stream),
    "customer-merge-stream": ("cust_log", jobs.run_customer_merge_stream),
}


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="tributary", description=__doc__.split("\n\n")[0])
    p.add_argument("job", choices=sorted([*BATCH_JOBS, *STREAM_JOBS, "join-stream"]))
    p.add_argument("input", help="folder holding one <topic>.parquet per topic")
    p.add_argument("output", help="folder for the job's tables")
    p.add_argument("--checkpoint", help="checkpoint folder (stream jobs)")
    a = p.parse_args(argv)
    spark = use_utc(SparkSession.builder.appName(f"tributary-{a.job}").getOrCreate())
    if a.job in BATCH_JOBS:
        BATCH_JOBS[a.job](spark, a.input, a.output)
        return
    if not a.checkpoint:
        p.error("stream jobs need --checkpoint")
    if a.job == "join-stream":
        jobs.run_join_stream(topic_log_stream(spark, a.input, "cust_log"), topic_log_stream(spark, a.input, "order_log"),
                             a.output, a.checkpoint)
        return
    topic, run = STREAM_JOBS[a.job]
    run(topic_log_stream(spark, a.input, topic), a.output, a.checkpoint)


if __name__ == "__main__":
    main()
