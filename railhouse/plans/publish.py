"""Jobs that publish messages to the log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from railhouse.operators.responses import (
    UNPUBLISHED_OUTCOMES,
    validate_responses,
    nest_runs,
    explode_responses,
)
from railhouse.operators.skew import repartition_in_order
from railhouse.plans.batch import run_batch
from railhouse.schemas import RESPONSES_SCHEMA
from railhouse.sources.log import MessageLog, open_log
from railhouse.sources.tables import AppendTable, WriteId
from railhouse.sources.zones import ZonePaths

logger = logging.getLogger(__name__)


def publish_elements(responses: DataFrame, log: MessageLog, write_id: WriteId) -> None:
    """Publish each element of each valid response, and warn about responses with no messages.

    Responses are sorted before they are split, and counted with an ``Observation``, so each body
    is parsed only once.
    """
    if log.holds(write_id):
        return
    unpublished_metrics = Observation()
    counts = (
        F.count_if(F.col("outcome") == outcome).alias(outcome)
        for outcome in UNPUBLISHED_OUTCOMES
    )
    validated_responses = validate_responses(
        repartition_in_order(responses, ["fetched_at", "fetch_id"])
    )
    log.publish(
        explode_responses(validated_responses.observe(unpublished_metrics, *counts)),
        write_id,
    )
    for outcome, count in unpublished_metrics.get.items():
        if count:
            logger.warning("No message from %d response(s): %s", count, outcome)


def publish_responses(
    spark: SparkSession, responses_path: str, log: str, run_id: WriteId | None = None
) -> None:
    """Publish stored feed responses to the log, one message per train."""
    responses = AppendTable(spark, responses_path, RESPONSES_SCHEMA).read()
    publish_elements(responses, open_log(spark, log), run_id or WriteId())


def ingest_responses(
    spark: SparkSession,
    responses_path: str,
    log: str,
    zone_paths: ZonePaths,
    run_id: WriteId | None = None,
) -> None:
    """Run the pipeline end to end: publish the responses, then process the log into the zones."""
    run_id = run_id or WriteId()
    publish_responses(spark, responses_path, log, run_id)
    run_batch(spark, log, zone_paths, run_id)


def republish_standard(
    spark: SparkSession, zone_paths: ZonePaths, log: str, run_id: WriteId | None = None
) -> None:
    """Republish the standard zone to a log, one message per train run."""
    messages = nest_runs(zone_paths.open(spark).standard.read())
    open_log(spark, log).publish(messages, run_id or WriteId())
