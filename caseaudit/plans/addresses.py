"""Open cases at the same address."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseaudit.plans.backlog import open_info
from caseaudit.schemas import KEY


@F.pandas_udf(T.StringType())
def common_form(address: pd.Series) -> pd.Series:
    """Composed letters (NFC) in lower case, with single spaces between words; Spark has no function for the first."""
    return address.map(lambda a: " ".join(unicodedata.normalize("NFC", a).lower().split()), na_action="ignore")


def shared_addresses(info: DataFrame, eligible: DataFrame) -> DataFrame:
    """``address``, ``case_id`` and ``cases_at_address``, for addresses where two or more eligible cases lie.

    Addresses are compared in their common form; NULL and blank ones are no
    address.  They are counted apart from the cases, so an address that very
    many cases share is spread over many tasks.
    """
    rows = open_info(info).join(eligible, KEY, "left_semi").select("address", KEY).where("address IS NOT NULL")
    places = (rows.distinct().select(common_form("address").alias("address"), KEY)
              .where("address <> ''").distinct())
    shared = places.groupBy("address").agg(F.count("*").alias("cases_at_address")).where("cases_at_address > 1")
    return places.join(shared, "address").select("address", KEY, "cases_at_address")
