"""Vendor attribute snapshots parsed into typed fundamentals.

Each ticker's latest snapshot (by ``fetched_at``) is chosen with a grouped max
over ``(fetched_at, payload)``, which combines map-side; only that one payload
per ticker is then parsed. The JSON is read once per row into a struct of text
fields, so numbers arrive as their literal text and are converted with the same
strict rule whether the vendor sent ``1.5`` or ``"1.5"``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerscope.functions.columns import finite, number_text, whole_number

# Output column, payload key and kind, in output order.
FIELDS = (
    ("shares_outstanding", "sharesOutstanding", "double"),
    ("snapshot_market_cap", "marketCap", "double"),
    ("total_debt", "totalDebt", "double"),
    ("total_cash", "totalCash", "double"),
    ("total_revenue", "totalRevenue", "double"),
    ("trailing_eps", "trailingEps", "double"),
    ("total_equity", "totalEquity", "double"),
    ("profit_margins", "profitMargins", "double"),
    ("earnings_growth", "earningsGrowth", "double"),
    ("revenue_growth", "revenueGrowth", "double"),
    ("gross_margins", "grossMargins", "double"),
    ("ebitda_margins", "ebitdaMargins", "double"),
    ("operating_margins", "operatingMargins", "double"),
    ("enterprise_to_revenue", "enterpriseToRevenue", "double"),
    ("enterprise_to_ebitda", "enterpriseToEbitda", "double"),
    ("audit_risk", "auditRisk", "double"),
    ("board_risk", "boardRisk", "double"),
    ("compensation_risk", "compensationRisk", "double"),
    ("shareholder_rights_risk", "shareHolderRightsRisk", "double"),
    ("governance_epoch_date", "governanceEpochDate", "epoch"),
    ("compensation_as_of_epoch_date", "compensationAsOfEpochDate", "epoch"),
    ("dividend_rate", "dividendRate", "double"),
    ("vendor_dividend_yield", "dividendYield", "double"),
    ("vendor_payout_ratio", "payoutRatio", "double"),
    ("five_year_avg_dividend_yield", "fiveYearAvgDividendYield", "double"),
    ("vendor_beta", "beta", "double"),
    ("book_value", "bookValue", "double"),
    ("last_fiscal_year_end", "lastFiscalYearEnd", "epoch"),
    ("next_fiscal_year_end", "nextFiscalYearEnd", "epoch"),
    ("most_recent_quarter", "mostRecentQuarter", "epoch"),
    ("earnings_quarterly_growth", "earningsQuarterlyGrowth", "double"),
    ("last_split_factor", "lastSplitFactor", "text"),
    ("last_split_date", "lastSplitDate", "epoch"),
    ("first_trade_date_epoch_utc", "firstTradeDateEpochUtc", "epoch"),
    ("financial_currency", "financialCurrency", "text"),
)
COLUMNS = [name for name, _, _ in FIELDS]
# The attributes copied onto every enriched bar (formula inputs are left out).
ATTRIBUTES = [
    "profit_margins", "earnings_growth", "revenue_growth", "gross_margins", "ebitda_margins",
    "operating_margins", "enterprise_to_revenue", "enterprise_to_ebitda", "audit_risk", "board_risk",
    "compensation_risk", "shareholder_rights_risk", "governance_epoch_date",
    "compensation_as_of_epoch_date", "dividend_rate", "vendor_dividend_yield", "vendor_payout_ratio",
    "five_year_avg_dividend_yield", "vendor_beta", "book_value", "last_fiscal_year_end",
    "next_fiscal_year_end", "most_recent_quarter", "earnings_quarterly_growth", "last_split_factor",
    "last_split_date", "first_trade_date_epoch_utc", "financial_currency",
]
_KIND = {name: kind for name, _, kind in FIELDS}
_PAYLOAD = T.StructType([T.StructField(key, T.StringType(), True) for _, key, _ in FIELDS])

SCHEMA = T.StructType(
    [T.StructField("ticker", T.StringType()), T.StructField("fetched_at", T.TimestampType())]
    + [
        T.StructField(name, {"double": T.DoubleType(), "epoch": T.LongType(), "text": T.StringType()}[kind])
        for name, _, kind in FIELDS
    ]
)


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Each ticker's snapshot with the latest fetched_at (exact repeats count once)."""
    best = snapshots.groupBy("ticker").agg(F.max(F.struct("fetched_at", "payload")).alias("s"))
    return best.select("ticker", F.col("s.fetched_at").alias("fetched_at"), F.col("s.payload").alias("payload"))


def parse_payload(snapshots: DataFrame) -> DataFrame:
    """Typed attribute columns from raw JSON payloads; bad values become NULL.

    Three projections, each reading the previous one's columns: text (trimmed for numbers),
    then the strict number rule, then the finiteness and whole-number checks.
    Evaluating each step once per field keeps the generated code small; one
    nested expression per field would repeat the regex and the cast several
    times over.
    """
    # Alone, an object would be accepted whatever follows it; as the only element of a list it is not.
    listed = F.from_json(F.concat(F.lit("["), "payload", F.lit("]")), T.ArrayType(_PAYLOAD), {"mode": "PERMISSIVE"})
    parsed = snapshots.withColumn("p", listed).withColumn("p", F.when(F.size("p") == 1, F.get("p", F.lit(0))))
    text = parsed.select("ticker", "fetched_at", *[
        (F.col(f"p.{key}") if kind == "text" else F.trim(F.col(f"p.{key}"))).alias(name) for name, key, kind in FIELDS])
    numbers = text.select("ticker", "fetched_at", *[
        (number_text(F.col(name)) if kind != "text" else F.col(name)).alias(name) for name, _, kind in FIELDS
    ])
    cols = []
    for name, _, kind in FIELDS:
        c = F.col(name)
        if kind == "double":
            cols.append(finite(c).alias(name))
        elif kind == "epoch":
            cols.append(whole_number(c).alias(name))
        else:
            cols.append(c)
    return numbers.select("ticker", "fetched_at", *cols)


def parse_fundamentals(snapshots: DataFrame) -> DataFrame:
    """One typed fundamentals row per ticker from its latest snapshot."""
    return parse_payload(latest_snapshots(snapshots))
