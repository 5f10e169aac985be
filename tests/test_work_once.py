"""Dear steps run once per row, and no task sorts the texts of a whole file."""

from pyspark.sql import functions as F

from quoteflow.functions.fields import FEED_FIELDS
from quoteflow.operators import feed as fd
from quoteflow.operators import messages as ms
from quoteflow.operators import monitoring as mo
from quoteflow.sources import responses as rs

# Made up for the test.
LOG = [(1, "live-quotes", "symbol,bid", '"AB","1"'), (2, "live-quotes", "symbol,bid", '"AB","2"'), (2, "live-quotes", "symbol,bid", '"AB","2"')]


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def log(spark):
    return spark.createDataFrame(LOG, "seq long, topic string, msg_key string, msg_value string").withColumn("ingest_ts", F.lit("2026-03-02").cast("timestamp_ntz"))


def test_a_message_is_split_once(spark):
    rows = ms.history_rows(ms.accepted_messages(log(spark)))
    assert plan(rows).count("split(msg_key") == 1
    assert [r.fields["bid"] for r in rows.orderBy("seq").collect()] == ["1", "2"]


def test_a_response_is_parsed_once(spark):
    made_up = '{"quoteResponse":{"result":[{"symbol":"AB","bid":1.50}]}}'
    quotes = rs.flatten_quotes(rs.parse_responses(spark.createDataFrame([(1, 1, made_up)], "poll_id long, feed_id long, body string").withColumn("polled_at", F.lit(None))))
    assert plan(quotes).count("regexp_replace(body") == 1
    fields = fd.project_fields(quotes).select("field_no", "field", "value").orderBy("field_no").collect()
    assert [tuple(r) for r in fields] == [(i + 1, f, {"symbol": "AB", "bid": "1.50"}.get(f, "")) for i, f in enumerate(FEED_FIELDS)]


def test_one_expression_encodes_all_fields(spark):
    quotes = spark.createDataFrame([({"symbol": "AB", "bid": 'a"b'},), ({"bid": None},)], "quote map<string,string>")
    encoded = fd.encode_messages(quotes, ["bid", "ask", "symbol"])
    assert plan(encoded).count("coalesce(") == 1
    assert [tuple(r)[1:] for r in encoded.collect()] == [("bid,ask,symbol", '"a"b","","AB"'), ("bid,ask,symbol", '"","",""')]


def test_accounts_come_from_fates_without_parsing_again(spark):
    # Made up for the test: a feed's market closes with poll 2, so poll 3 is held back.
    polls = [(1, "REGULAR", "stored"), (2, "CLOSED", "stored"), (3, "CLOSED", "stored"), (3, "CLOSED", "unlisted")]
    fates = spark.createDataFrame([(7, poll, pos, fate, {"marketState": state}) for pos, (poll, state, fate) in enumerate(polls)],
                                  "feed_id long, poll_id long, pos int, _fate string, quote map<string,string>").withColumn("poll_date", F.lit("2026-03-02").cast("date"))
    accounts = mo.quote_accounting(fates)
    assert "split(" not in plan(accounts)
    assert {(r.fate, r.n_quotes, r.n_history_rows) for r in accounts.collect()} == {("stored", 2, 3), ("closed", 1, 0), ("unlisted", 1, 0)}


def test_copies_are_looked_for_after_the_log_is_dealt_out(spark):
    out = ms.distinct_messages(log(spark))
    steps = out._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in steps[steps.index("Exchange"):] and out.count() == 2
