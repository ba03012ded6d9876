"""HTML and JSON text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def html_escape(text: Column) -> Column:
    """Escape the five HTML special characters the way Go's html/template does."""
    t = F.replace(F.coalesce(text, F.lit("")), F.lit("&"), F.lit("&amp;"))
    for raw, esc in (("<", "&lt;"), (">", "&gt;"), ('"', "&#34;"), ("'", "&#39;")):
        t = F.replace(t, F.lit(raw), F.lit(esc))
    return t


def web_safe_json(json_text: Column) -> Column:
    """Rewrite compact JSON text so <, >, & and U+2028/U+2029 appear as \\u escapes."""
    t = json_text
    for raw, esc in (("<", "\\u003c"), (">", "\\u003e"), ("&", "\\u0026"),
                     ("\u2028", "\\u2028"), ("\u2029", "\\u2029")):
        t = F.replace(t, F.lit(raw), F.lit(esc))
    return t
