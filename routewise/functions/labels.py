"""The worksheet's flags and decision rules as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from routewise.schema import (
    COMPLETED,
    MISSED_STOP,
    NO,
    NO_RECENT_SALE,
    NON_BUY,
    SERVED_RECENTLY,
    YES,
)


def flag_sale_made(matched: Column) -> Column:
    """``Yes`` when an expected-day invoice matched, else ``No``."""
    return F.when(matched, F.lit(YES)).otherwise(F.lit(NO))


def flag_positive_sale(net_sales: Column) -> Column:
    """1 when the rounded net is non-null and non-zero (a net return scores 1), else 0."""
    return F.when(net_sales.isNotNull() & (net_sales != 0), 1).otherwise(0)


def ntz_text(ts: Column) -> Column:
    """A timestamp_ntz as ``yyyy-MM-dd HH:mm:ss``, whatever the session time zone.

    ``date_format`` would pass the value through the session time zone, which moves
    wall-clock times inside a daylight-saving gap; the string cast does not.
    """
    return F.substring(ts.cast("string"), 1, 19)


def label_no_sale(last_sale_ts: Column) -> Column:
    """The last sale time as text, or ``No Sale Last 6 Days`` when there is none."""
    return F.coalesce(ntz_text(last_sale_ts), F.lit(NO_RECENT_SALE))


def classify_service(sale_made: Column, last_sale_amount: Column) -> Column:
    """Service status: completed on the day, served recently, or a non-buy."""
    return (
        F.when(sale_made == YES, F.lit(COMPLETED))
        .when(last_sale_amount.isNotNull(), F.lit(SERVED_RECENTLY))
        .otherwise(F.lit(NON_BUY))
    )


def classify_outcome(reason: Column, last_sale_date: Column, status: Column) -> Column:
    """Final result: a survey reason wins, then missed stop, served recently, completed."""
    fallback = (
        F.when((last_sale_date == NO_RECENT_SALE) & (status == NON_BUY), F.lit(MISSED_STOP))
        .when(status == SERVED_RECENTLY, F.lit(SERVED_RECENTLY))
        .otherwise(F.lit(COMPLETED))
    )
    return F.coalesce(reason, fallback)
