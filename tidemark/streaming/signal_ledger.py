"""Position ledger maintained while scored signals stream in, in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.backtest import DEFAULT_COST_RATE, LEDGER_COLUMNS, clean_signals, position_ledger
from tidemark.streaming.ticker_table import PARTS, TickerTable

SIGNAL_COLUMNS = ["model", "date", "ticker", "future_return", "label", "prediction"]
SIGNAL_SCHEMA = "model string, date date, ticker string, future_return double, label double, prediction double"
LEDGER_SCHEMA = "model string, date date, ticker string, " + ", ".join(f"{c} double" for c in LEDGER_COLUMNS[2:])


def ledger_table(root: str, parts: int = PARTS) -> TickerTable:
    return TickerTable(f"{root}/ledger", LEDGER_SCHEMA, parts)


def start_signal_ledger(
    signal_stream: DataFrame,
    root: str,
    checkpoint: str,
    cost_rate: float = DEFAULT_COST_RATE,
    parts: int = PARTS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the ledger stream; ``root`` receives the cleaned signals and the ledger.

    A signal dated before others of its series changes the position that the
    next one starts from, so the ledger of the touched partitions is computed
    anew.  Signals are stored with their batch, since equal signals all count:
    a batch that Spark replays after a stop first takes its earlier rows out.
    """
    signals = TickerTable(f"{root}/signals", f"{SIGNAL_SCHEMA}, batch long", parts)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        new = clean_signals(batch).select(*SIGNAL_COLUMNS, F.lit(batch_id).cast("long").alias("batch"))
        touched = signals.merge(new, lambda rows: rows, stored_rows=F.col("batch") != batch_id)
        if touched:
            rows = signals.read(batch.sparkSession, touched)
            ledger_table(root, parts).replace(position_ledger(rows, cost_rate), touched)

    writer = signal_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply_batch)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The stored position ledger."""
    return ledger_table(root).read(spark)
