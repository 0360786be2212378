"""Jobs over strategy books: the signal feed priced from the clean bar table.

A book is ``(strategy, venue, symbol)``. Signal rows are de-duplicated, matched to the valid bar
at the same time, and run through the position/ledger operators. Each job takes
``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.columns import within_tolerance
from candlewick.functions.series import SeriesLayout
from candlewick.operators import ledger as led
from candlewick.operators.delays import with_next_bar
from candlewick.plans.prices import INITIAL_CASH, VALID_BARS_SQL, valid_bars
from candlewick.sources.tables import SIGNAL_FEED, read_table

BOOK = list(led.BOOK_KEYS)

# Fee rate of the fee-charging book reports, and the slippage of the slippage report, as
# fractions of traded notional.
REPORT_FEE = 0.001
REPORT_SLIPPAGE = 0.0005


def signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The signal feed with repeated rows collapsed: one row per book and bar."""
    return led.distinct_signals(read_table(spark, data_dir, SIGNAL_FEED))


def priced(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated signal rows with the close of the matching valid bar."""
    return led.priced_signals(signals(spark, data_dir), valid_bars(spark, data_dir))


def priced_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The priced rows with nothing but their order. Columns that a ledger doesn't use would keep Spark from reusing shuffles."""
    return priced(spark, data_dir).select(*BOOK, "bar_ts", "close", "signal")


def position_state(spark: SparkSession, data_dir: str, layout: SeriesLayout | None = None) -> DataFrame:
    """Held position after each signal row of every book; redundant and invalid orders change nothing."""
    return led.position_state(signals(spark, data_dir), layout)


def trade_signal(spark: SparkSession, data_dir: str, layout: SeriesLayout | None = None) -> DataFrame:
    """Orders implied by each book's targets: target minus the previous target (rows without a target dropped)."""
    return led.trade_signal(signals(spark, data_dir), layout)


def strategy_returns(spark: SparkSession, data_dir: str, layout: SeriesLayout | None = None) -> DataFrame:
    """Per priced signal row: the bar's return and what the previous row's target earned from it."""
    rows, lay = led.target_rows(priced(spark, data_dir), layout)
    return lay.settle(rows).select(*BOOK, "bar_ts", "close", "target", "returns_pct", "strategy_returns")


def backtest_targets(spark: SparkSession, data_dir: str, initial_cash: float = INITIAL_CASH,
                     layout: SeriesLayout | None = None) -> DataFrame:
    """Vectorised equity curve of every book from its target column; no fee."""
    rows, lay = led.target_rows(priced(spark, data_dir), layout)
    rows = led.compound(rows, lay, "strategy_returns", initial_cash)
    return lay.settle(rows).select(*BOOK, "bar_ts", "strategy_returns", "cum_return", "equity")


def final_only_backtest(spark: SparkSession, data_dir: str, initial_cash: float = INITIAL_CASH,
                        layout: SeriesLayout | None = None) -> DataFrame:
    """Final return of every book as one product aggregate; the curve is never built."""
    rows, lay = led.target_rows(priced(spark, data_dir), layout)
    growth = F.product(F.lit(1.0) + F.col("strategy_returns"))
    out = lay.settle(rows).groupBy(*BOOK).agg(F.count(F.lit(1)).alias("bars"), (growth - F.lit(1.0)).alias("total_return"))
    return out.withColumn("equity", F.lit(float(initial_cash)) * (F.lit(1.0) + F.col("total_return")))


def turnover_fee_backtest(spark: SparkSession, data_dir: str, fee: float = REPORT_FEE, initial_cash: float = INITIAL_CASH,
                          layout: SeriesLayout | None = None) -> DataFrame:
    """Vectorised curve net of a linear fee on turnover."""
    rows, lay = led.target_rows(priced(spark, data_dir), layout)
    rows = rows.withColumn("net_return", F.col("strategy_returns") - F.col("turnover") * F.lit(float(fee)))
    rows = led.compound(rows, lay, "net_return", initial_cash)
    return lay.settle(rows).select(*BOOK, "bar_ts", "turnover", "net_return", "cum_return", "equity")


def portfolio_ledger(spark: SparkSession, data_dir: str, fee: float = 0.0, initial_cash: float = INITIAL_CASH,
                     layout: SeriesLayout | None = None) -> DataFrame:
    """Cash, units, position, fee and equity after every priced row of every book (all-in/all-out fills)."""
    return led.portfolio_ledger(priced(spark, data_dir), initial_cash, fee, layout)


def _ledger(spark, data_dir, fee, layout, fees_to_date=False, slippage=0.0):
    rows, lay = led.ledger_rows(priced_orders(spark, data_dir), fee, INITIAL_CASH, slippage, layout, fees_to_date=fees_to_date)
    return lay.settle(rows)


def trade_fees(spark: SparkSession, data_dir: str, fee: float = REPORT_FEE, layout: SeriesLayout | None = None) -> DataFrame:
    """Trade and fee of every priced row of every book at the report fee rate."""
    return _ledger(spark, data_dir, fee, layout).select(*BOOK, "bar_ts", "trade", "fee", "equity")


def cumulative_fees(spark: SparkSession, data_dir: str, fee: float = REPORT_FEE, layout: SeriesLayout | None = None) -> DataFrame:
    """Fee of every priced row and the running total of fees per book."""
    return _ledger(spark, data_dir, fee, layout, fees_to_date=True).select(*BOOK, "bar_ts", "fee", "fees_to_date")


def trade_blotter(spark: SparkSession, data_dir: str, fee: float = REPORT_FEE, layout: SeriesLayout | None = None) -> DataFrame:
    """Executed trades: side, fill price, units, notional, fee and the cash left after the fill."""
    rows = _ledger(spark, data_dir, fee, layout).filter(F.col("trade") != 0)
    side = F.when(F.col("trade") == 1, F.lit("buy")).otherwise(F.lit("sell"))
    return rows.select(
        *BOOK, "bar_ts", side.alias("side"), F.col("fill_price").alias("price"), "units",
        (F.col("units") * F.col("fill_price")).alias("notional"), "fee", F.col("cash").alias("cash_after"),
    )


def signal_delay_cost(spark: SparkSession, data_dir: str, layout: SeriesLayout | None = None) -> DataFrame:
    """What each trade loses because its signal comes out after the price that the ledger fills it at.

    The real fill is the close of the first valid bar that ends after the signal came out; ``cost`` is the fraction lost, negative for a gain.
    """
    trades = _ledger(spark, data_dir, 0.0, layout).filter(F.col("trade") != 0)
    side = F.when(F.col("trade") == 1, F.lit("buy")).otherwise(F.lit("sell"))
    trades = trades.select(*BOOK, "bar_ts", side.alias("side"), F.col("fill_price").alias("price"))
    emitted = trades.join(signals(spark, data_dir).select(*BOOK, "bar_ts", "emitted_at"), [*BOOK, "bar_ts"])
    change = F.col("next_price") / F.col("price") - 1
    return with_next_bar(emitted, valid_bars(spark, data_dir), "emitted_at").select(
        *BOOK, "bar_ts", "side", "price", F.col("next_ts").alias("fill_ts"), F.col("next_price").alias("fill_price"),
        F.when(F.col("side") == "buy", change).otherwise(-change).alias("cost"))


def signal_backtest_summary(spark: SparkSession, data_dir: str, fee: float = REPORT_FEE,
                            layout: SeriesLayout | None = None) -> DataFrame:
    """Per book: bars, buys, sells, fees paid and the final position and equity of the ledger."""
    return led.ledger_totals(priced(spark, data_dir), fee, INITIAL_CASH, 0.0, layout).select(
        *BOOK, "bars", "buys", "sells", "fees_paid", "final_position", "final_equity")


def slippage_backtest(spark: SparkSession, data_dir: str, fee: float = REPORT_FEE, slippage: float = REPORT_SLIPPAGE,
                      layout: SeriesLayout | None = None) -> DataFrame:
    """Per book: fills and final equity of the ledger with slippage on every fill besides the fee."""
    totals = led.ledger_totals(priced(spark, data_dir), fee, INITIAL_CASH, slippage, layout)
    return totals.select(*BOOK, (F.col("buys") + F.col("sells")).alias("fills"), "final_equity")


def ledger_vs_vectorised(spark: SparkSession, data_dir: str, layout: SeriesLayout | None = None) -> DataFrame:
    """Ledger final equity (fee 0, feed signals) against the target curve's, per book.

    Both come from one pass over the priced rows, reduced block by block.
    """
    out = led.ledger_totals(priced(spark, data_dir), 0.0, INITIAL_CASH, 0.0, layout, target="target").select(
        *BOOK, F.col("final_equity").alias("ledger"), F.col("curve_equity").alias("vectorised"))
    return out.select(*BOOK, "ledger", "vectorised", within_tolerance("ledger", "vectorised").alias("agree"))


# ---------------------------------------------------------------------------------------------
# SQL statements of the results (DuckDB dialect). The ledger is stated as a recursive walk over each book's rows,
# the way a simulator steps through it, so the closed form above is checked by another method.

DISTINCT_SIGNALS_SQL = """
SELECT DISTINCT strategy, venue, symbol, bar_ts, target, signal FROM signal_feed
"""

PRICED_SQL = f"""
SELECT s.strategy, s.venue, s.symbol, s.bar_ts, s.target, s.signal, b.close
FROM ({DISTINCT_SIGNALS_SQL}) s JOIN ({VALID_BARS_SQL}) b
  ON s.venue = b.venue AND s.symbol = b.symbol AND s.bar_ts = b.ts
"""

POSITION_STATE_SQL = f"""
SELECT strategy, venue, symbol, bar_ts, signal,
       CAST(coalesce(last_value(CASE WHEN signal = 1 THEN 1 WHEN signal = -1 THEN 0 END IGNORE NULLS)
            OVER (PARTITION BY strategy, venue, symbol ORDER BY bar_ts
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS INTEGER) AS position
FROM ({DISTINCT_SIGNALS_SQL})
"""

TRADE_SIGNAL_SQL = f"""
SELECT strategy, venue, symbol, bar_ts, target,
       coalesce(target - lag(target) OVER (PARTITION BY strategy, venue, symbol ORDER BY bar_ts), 0) AS derived_signal
FROM ({DISTINCT_SIGNALS_SQL}) WHERE target IS NOT NULL
"""

STRATEGY_RETURNS_SQL = f"""
SELECT strategy, venue, symbol, bar_ts, close, target, returns_pct,
       coalesce(lag(target) OVER b, 0) * returns_pct AS strategy_returns
FROM (
  SELECT *, coalesce(close / lag(close) OVER b - 1, 0) AS returns_pct
  FROM ({PRICED_SQL}) WINDOW b AS (PARTITION BY strategy, venue, symbol ORDER BY bar_ts)
) WINDOW b AS (PARTITION BY strategy, venue, symbol ORDER BY bar_ts)
"""

BACKTEST_TARGETS_SQL = f"""
SELECT strategy, venue, symbol, bar_ts, strategy_returns, cum_return, {INITIAL_CASH} * (1 + cum_return) AS equity
FROM (
  SELECT *, product(1 + strategy_returns) OVER (PARTITION BY strategy, venue, symbol ORDER BY bar_ts
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS cum_return
  FROM ({STRATEGY_RETURNS_SQL})
)
"""

FINAL_ONLY_BACKTEST_SQL = f"""
SELECT strategy, venue, symbol, count(*) AS bars, product(1 + strategy_returns) - 1 AS total_return,
       {INITIAL_CASH} * product(1 + strategy_returns) AS equity
FROM ({STRATEGY_RETURNS_SQL}) GROUP BY strategy, venue, symbol
"""

TURNOVER_FEE_BACKTEST_SQL = f"""
SELECT strategy, venue, symbol, bar_ts, turnover, net_return, cum_return, {INITIAL_CASH} * (1 + cum_return) AS equity
FROM (
  SELECT *, product(1 + net_return) OVER (PARTITION BY strategy, venue, symbol ORDER BY bar_ts
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS cum_return
  FROM (
    SELECT *, strategy_returns - turnover * {REPORT_FEE} AS net_return
    FROM (
      SELECT *, CASE WHEN row_number() OVER b = 1 THEN 0
                     ELSE abs(coalesce(target, 0) - coalesce(lag(target) OVER b, 0)) END AS turnover
      FROM ({STRATEGY_RETURNS_SQL}) WINDOW b AS (PARTITION BY strategy, venue, symbol ORDER BY bar_ts)
    )
  )
)
"""


def ledger_walk_sql(fee: float, slippage: float = 0.0, initial_cash: float = INITIAL_CASH) -> str:
    """Every book's ledger, stepped row by row with a recursive query."""
    return f"""
WITH RECURSIVE n AS (
  SELECT *, row_number() OVER (PARTITION BY strategy, venue, symbol ORDER BY bar_ts) AS i FROM ({PRICED_SQL})
), walk AS (
  SELECT strategy, venue, symbol, i, bar_ts, close, signal,
         CASE WHEN signal = 1 THEN 1 ELSE 0 END AS position,
         CAST(CASE WHEN signal = 1 THEN 0.0 ELSE {initial_cash} END AS DOUBLE) AS cash,
         CAST(CASE WHEN signal = 1 THEN {initial_cash} / (close * (1 + {slippage}) * (1 + {fee})) ELSE 0.0 END AS DOUBLE) AS size,
         CASE WHEN signal = 1 THEN 1 ELSE 0 END AS trade,
         CAST(CASE WHEN signal = 1 THEN {initial_cash} / (close * (1 + {slippage}) * (1 + {fee})) * close * (1 + {slippage}) * {fee}
              ELSE 0.0 END AS DOUBLE) AS fee
  FROM n WHERE i = 1
  UNION ALL
  SELECT n.strategy, n.venue, n.symbol, n.i, n.bar_ts, n.close, n.signal,
         CASE WHEN n.signal = 1 AND w.position = 0 THEN 1 WHEN n.signal = -1 AND w.position = 1 THEN 0 ELSE w.position END,
         CASE WHEN n.signal = 1 AND w.position = 0 THEN 0.0
              WHEN n.signal = -1 AND w.position = 1 THEN w.size * n.close * (1 - {slippage}) * (1 - {fee})
              ELSE w.cash END,
         CASE WHEN n.signal = 1 AND w.position = 0 THEN w.cash / (n.close * (1 + {slippage}) * (1 + {fee}))
              WHEN n.signal = -1 AND w.position = 1 THEN 0.0
              ELSE w.size END,
         CASE WHEN n.signal = 1 AND w.position = 0 THEN 1 WHEN n.signal = -1 AND w.position = 1 THEN -1 ELSE 0 END,
         CASE WHEN n.signal = 1 AND w.position = 0
                   THEN w.cash / (n.close * (1 + {slippage}) * (1 + {fee})) * n.close * (1 + {slippage}) * {fee}
              WHEN n.signal = -1 AND w.position = 1 THEN w.size * n.close * (1 - {slippage}) * {fee}
              ELSE 0.0 END
  FROM walk w JOIN n ON n.strategy = w.strategy AND n.venue = w.venue AND n.symbol = w.symbol AND n.i = w.i + 1
)
SELECT strategy, venue, symbol, bar_ts, close, CAST(signal AS INTEGER) AS signal, CAST(position AS INTEGER) AS position,
       cash, size, fee, cash + size * close AS equity, CAST(trade AS INTEGER) AS trade
FROM walk
"""


PORTFOLIO_LEDGER_SQL = f"""
SELECT strategy, venue, symbol, bar_ts, close, signal, position, cash, size, fee, equity FROM ({ledger_walk_sql(0.0)})
"""

TRADE_FEES_SQL = f"""
SELECT strategy, venue, symbol, bar_ts, trade, fee, equity FROM ({ledger_walk_sql(REPORT_FEE)})
"""

CUMULATIVE_FEES_SQL = f"""
SELECT strategy, venue, symbol, bar_ts, fee,
       sum(fee) OVER (PARTITION BY strategy, venue, symbol ORDER BY bar_ts
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fees_to_date
FROM ({ledger_walk_sql(REPORT_FEE)})
"""

SIGNAL_DELAY_COST_SQL = f"""
WITH t AS (
  SELECT w.strategy, w.venue, w.symbol, w.bar_ts, w.trade, w.close AS price, s.emitted_at
  FROM ({ledger_walk_sql(0.0)}) w
  JOIN (SELECT strategy, venue, symbol, bar_ts, max(emitted_at) AS emitted_at FROM signal_feed GROUP BY ALL) s USING (strategy, venue, symbol, bar_ts)
  WHERE w.trade <> 0
)
SELECT t.strategy, t.venue, t.symbol, t.bar_ts, CASE WHEN trade = 1 THEN 'buy' ELSE 'sell' END AS side, price, b.ts AS fill_ts, b.close AS fill_price,
       trade * (b.close / price - 1) AS cost
FROM t ASOF LEFT JOIN ({VALID_BARS_SQL}) b ON t.venue = b.venue AND t.symbol = b.symbol AND t.emitted_at - INTERVAL 1 MINUTE < b.ts
"""

TRADE_BLOTTER_SQL = f"""
SELECT strategy, venue, symbol, bar_ts, CASE WHEN trade = 1 THEN 'buy' ELSE 'sell' END AS side,
       close AS price, units, units * close AS notional, fee, cash AS cash_after
FROM (
  SELECT *, CASE WHEN trade = 1 THEN size ELSE lag(size) OVER (PARTITION BY strategy, venue, symbol ORDER BY bar_ts) END AS units
  FROM ({ledger_walk_sql(REPORT_FEE)})
) WHERE trade <> 0
"""

SIGNAL_BACKTEST_SUMMARY_SQL = f"""
SELECT strategy, venue, symbol, count(*) AS bars, count_if(trade = 1) AS buys, count_if(trade = -1) AS sells,
       sum(fee) AS fees_paid, arg_max(position, bar_ts) AS final_position, arg_max(equity, bar_ts) AS final_equity
FROM ({ledger_walk_sql(REPORT_FEE)}) GROUP BY strategy, venue, symbol
"""

SLIPPAGE_BACKTEST_SQL = f"""
SELECT strategy, venue, symbol, count_if(trade <> 0) AS fills, arg_max(equity, bar_ts) AS final_equity
FROM ({ledger_walk_sql(REPORT_FEE, REPORT_SLIPPAGE)}) GROUP BY strategy, venue, symbol
"""

LEDGER_VS_VECTORISED_SQL = f"""
SELECT strategy, venue, symbol, ledger, vectorised,
       coalesce(NOT isnan(ledger) AND NOT isnan(vectorised)
                AND abs(ledger - vectorised) <= 1e-8 + 1e-5 * abs(vectorised), false) AS agree
FROM (
  SELECT l.strategy, l.venue, l.symbol, l.ledger, v.equity AS vectorised
  FROM (SELECT strategy, venue, symbol, arg_max(equity, bar_ts) AS ledger FROM ({ledger_walk_sql(0.0)})
        GROUP BY strategy, venue, symbol) l
  JOIN ({FINAL_ONLY_BACKTEST_SQL}) v USING (strategy, venue, symbol)
)
"""

STREAM_SIGNAL_LEDGER_SQL = f"""
SELECT strategy, venue, symbol, bar_ts, position, cash, size, equity FROM (
  SELECT *, row_number() OVER (PARTITION BY strategy, venue, symbol ORDER BY bar_ts DESC) AS k FROM ({ledger_walk_sql(0.0)})
) WHERE k = 1
"""
