"""The ingest job: one topic of the message log validated, decoded and written to both tables.

Each batch (a batch run or a micro-batch) writes its rejects to quarantine and its accepted messages
to history; the live table is then rewritten from what history got, and the commit marks the batch
done. A message is known by its topic and seq, so one that comes again, from a restarted stream, a
new checkpoint or a second run, is stored once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.operators.messages import accepted_messages, distinct_messages, history_rows, rejected, validate_messages
from quoteflow.operators.tables import entries_to_live, latest_stored, merge_live
from quoteflow.sources.store import QuoteStore


def ingest_batch(store: QuoteStore, messages: DataFrame, topic: str) -> None:
    """Store the messages of ``topic`` that the store doesn't have yet, as one batch.

    Only seqs up to the highest one stored can be there already, or be late; without any, nothing
    stored is looked at. Late messages go to history, and to the fields of the live table that no
    later message has set.
    """
    done = store.progress()
    batch_id, reached = done.batch_id + 1, done.seqs.get(topic)
    low, high = messages.agg(F.min("seq"), F.max("seq")).first()
    if high is None:
        return
    late = reached is not None and low <= reached
    if late:
        known = store.stored_seqs(topic, low, min(high, reached), batch_id)
        messages = messages.join(known, "seq", "left_anti")
        if messages.isEmpty():
            return
    # Rejects are few, so copies are looked for among them alone and the log isn't shuffled for them.
    store.quarantine(distinct_messages(rejected(validate_messages(messages, dedupe=False))), batch_id)
    rows = history_rows(accepted_messages(messages, None)).withColumnRenamed("ingest_ts", "written_at")
    store.append_history(rows.withColumn("topic", F.lit(topic)), batch_id)
    stored = new = store.read_batch(batch_id).select("symbol", "seq", "fields", "written_at")
    if late:
        overtaken = stored.where(F.col("seq") <= reached).select("symbol")
        since = store.read_history().where((F.col("topic") == topic) & (F.col("seq") > low) & (F.col("batch_id") < batch_id))
        new = new.unionByName(since.select(*new.columns).join(overtaken, "symbol", "left_semi"))
    prior = store.read_live()
    stamps = (stored.select("symbol", F.col("written_at").alias("updated_at"))
              .unionByName(prior.select("symbol", "updated_at")).groupBy("symbol").agg(F.max("updated_at").alias("updated_at")))
    live = entries_to_live(merge_live(prior, latest_stored(new))).join(stamps, "symbol", "left")
    store.write_live(live, batch_id)
    store.commit(batch_id, batch_id, {**done.seqs, topic: max(high, reached or high)})


def topic_to_tables(spark: SparkSession, messages: DataFrame, store: QuoteStore,
                    topic: str = "live-quotes") -> DataFrame:
    """Run the ingest job over the messages of ``topic`` that the store doesn't have yet.

    A rerun finds nothing new and changes nothing; a log split over several runs, or shared with a
    stream, gives the same tables as one run. Returns the live table afterwards as (symbol, field,
    value) rows.
    """
    store.ensure_tables()
    ingest_batch(store, messages.where(F.col("topic") == topic), topic)
    return live_table_entries(store)


def live_table_entries(store: QuoteStore) -> DataFrame:
    return (store.read_live().select("symbol", F.explode("fields").alias("field", "value")))
