"""Column expressions for app reviews: Korean dates, star ratings, sentiment labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date written as "2025년 9월 3일": year, month and day, leading zeros allowed.
KOREAN_DATE = r"^([0-9]{4})년\s+([0-9]{1,2})월\s+([0-9]{1,2})일$"
# The star count inside an accessibility label such as "별표 5개 만점에 4개를 받았습니다."
STAR_RATING = r"(\d+(?:\.\d+)?)개를?\s*받았습니다"


def korean_date(text: Column) -> Column:
    """Parse ``YYYY년 M월 D일`` into a date; NULL when the form or the calendar date is wrong."""
    ok = text.rlike(KOREAN_DATE)
    iso = F.concat_ws("-", F.regexp_extract(text, KOREAN_DATE, 1),
                      F.lpad(F.regexp_extract(text, KOREAN_DATE, 2), 2, "0"),
                      F.lpad(F.regexp_extract(text, KOREAN_DATE, 3), 2, "0"))
    return F.when(ok, F.try_to_date(iso, "yyyy-MM-dd"))


def star_rating(label: Column) -> Column:
    """The star count in an accessibility label as a double; NULL when absent."""
    found = label.rlike(STAR_RATING)
    return F.when(found, F.regexp_extract(label, STAR_RATING, 1).try_cast("double"))


def sentiment(rating: Column, positive_min: float = 4, negative_max: float = 2) -> Column:
    """``positive`` from ``positive_min`` stars up, ``negative`` up to ``negative_max``; else NULL."""
    return (F.when(rating >= positive_min, F.lit("positive"))
            .when(rating <= negative_max, F.lit("negative")))
