"""Text renderings: shortest round-trip number text and URL path segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The JSON writer that Spark ships knows the fewest digits that read back to a
# double on every Java version; Spark's own cast prints more digits on some.
_JSON_NUMBERS = "com.fasterxml.jackson.core.io.NumberOutput"
# Below this, one digit can be enough where the JSON writer prints two.
_FEW_DIGITS_BELOW = 1e-321


def double_text(c: Column) -> Column:
    """The shortest decimal that reads back to the double ``c``.

    Plain with at least one fraction digit when ``1e-3 <= |x| < 1e7``,
    otherwise ``d.dddE<exp>``.  Zero of either sign is ``0.0``, null stays
    null; ``NaN``, ``Infinity`` and ``-Infinity`` are written as such.
    """
    text = F.java_method(F.lit(_JSON_NUMBERS), F.lit("toString"), c, F.lit(True))
    one_digit = F.replace(F.format_string("%.0e", c), F.lit("e"), F.lit(".0E"))
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c == 0, "0.0")
        .when((F.abs(c) < _FEW_DIGITS_BELOW) & (one_digit.try_cast("double") == c), one_digit)
        .otherwise(text)
    )


def url_path_segment(c: Column) -> Column:
    """Percent-encode text as one URL path segment.

    Letters, digits and ``-._~`` stay; every other UTF-8 byte becomes
    ``%XX`` in upper case.  Built on ``url_encode`` (form encoding), whose
    only differences are ``+`` for space, a bare ``*`` and an encoded ``~``.
    """
    encoded = F.url_encode(c)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))
