"""Ingestion of saved sales API responses, each a JSON body with a ``records`` array."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlot.frames import ensure_min_parallelism
from starlot.functions import strict_json
from starlot.sources.json_files import with_feed_columns
from starlot.sources.landing import ingest_records
from starlot.sources.runs import RunFolder

HTTP_OK = 200
UNUSABLE_RESPONSE = "unusable_response"


def ingest_responses(
    responses: DataFrame,
    bronze: RunFolder,
    quarantine: RunFolder,
    label: str | None = None,
) -> int:
    """Ingest the records in ``responses`` into bronze and return the run number.

    Unusable responses and rejected records are quarantined with their raw text.
    """
    records = parse_responses(ensure_min_parallelism(responses, "response_id"))
    return ingest_records(
        records,
        "api",
        bronze,
        quarantine,
        label,
        number_by=["response_id", "record_no"],
    )


def delivery_label(responses: DataFrame) -> str:
    """Return a deterministic, order-independent label for a batch of responses."""
    hashes = F.xxhash64("response_id", "landed_at").cast("decimal(38, 0)")
    return "responses-{}-{}".format(*responses.agg(F.count("*"), F.sum(hashes)).first())


def parse_responses(responses: DataFrame) -> DataFrame:
    """Return one row per record with a 1-based ``record_no``, the feed columns and a verdict.

    Records are validated independently. A failed response, or one whose body is not a single valid
    object with a ``records`` array, produces one row with a null ``record_no``.
    """
    body = strict_json.parse_named_fields(
        strict_json.tag_strings(F.col("raw_body")), ["records"]
    )
    is_http_ok = F.col("http_status") == HTTP_OK
    parsed_df = responses.withColumn(
        "records", F.when(is_http_ok, strict_json.field(body, "records"))
    ).withColumn("records", strict_json.array_elements(F.col("records")))

    # Fall back to the raw body, so a single pass yields both records and unusable responses.
    is_usable = F.col("usable")
    exploded_df = parsed_df.select(
        "response_id",
        "landed_at",
        F.col("records").isNotNull().alias("usable"),
        F.posexplode(F.coalesce("records", F.array("raw_body"))).alias(
            "index", "element"
        ),
    )
    element = F.col("element")
    return (
        with_feed_columns(exploded_df, F.when(is_usable, element))
        .withColumns(
            {
                "record_no": F.when(is_usable, F.col("index") + 1),
                "verdict": F.when(is_usable, F.col("verdict")).otherwise(
                    UNUSABLE_RESPONSE
                ),
                "raw_text": F.when(is_usable, strict_json.untag(element)).otherwise(
                    element
                ),
            }
        )
        .drop("usable", "index", "element")
    )
