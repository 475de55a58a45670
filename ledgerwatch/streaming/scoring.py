"""Score streaming events with a saved fraud model."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwatch import schemas
from ledgerwatch.fraud.features import build_model_inputs, with_label
from ledgerwatch.fraud.model import FraudModel
from ledgerwatch.operators.silver import filter_valid_events
from ledgerwatch.sources.tables import BatchTable, Lake
from ledgerwatch.sources.workspace import staging
from ledgerwatch.streaming.runtime import BATCH_SECONDS, start

# Contains no personally identifiable information (PII).
_SCORES_SCHEMA = schemas.struct(
    kafka_partition=schemas.INT,
    kafka_offset=schemas.LONG,
    event_id=schemas.TEXT,
    es_sospechosa=schemas.INT,
    probabilidad_sospechosa=schemas.DOUBLE,
    prediccion_binaria=schemas.INT,
)


def streaming_scores_table(lake: Lake) -> BatchTable:
    """Return the scores table, with one row per valid message that has a parseable timestamp."""
    return lake.batch_table("puntajes", _SCORES_SCHEMA)


def start_scoring(
    decoded: DataFrame,
    model_dir: str,
    clients: Callable[[], DataFrame],
    accounts: Callable[[], DataFrame],
    lake: Lake,
    interval: float | None = BATCH_SECONDS,
) -> StreamingQuery:
    """Score each message once with the saved model, reloading the master data for every batch."""
    model = FraudModel.load(model_dir)

    def score_batch(events_df: DataFrame, batch_id: int) -> None:
        with staging(lake.spark) as stage:
            inputs_df = stage(
                build_model_inputs(
                    events_df, clients(), accounts(), schemas.RECORD_KEY, stage
                )
            )
            # Filter after staging to avoid parsing every timestamp twice.
            timestamped_df = inputs_df.filter(F.isnotnull("ts"))
            streaming_scores_table(lake).write(
                model.score(with_label(timestamped_df), stage), batch_id
            )

    valid_df = filter_valid_events(decoded).drop("hash_evento", "kafka_timestamp")
    return start(
        valid_df.writeStream.foreachBatch(score_batch), lake, "puntajes", interval
    )
