"""Verification mail merge: one outbox row per issued verify code.

Delivery is outside the job; the outbox table is what a mailer reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctwarden import policy
from acctwarden.functions.text import html_escape

# Our own message layout; %1$s username (escaped), %2$s code, %3$s link,
# %4$d minutes to expiry.
BODY_TEMPLATE = (
    "<!doctype html><html><head><meta charset=\"UTF-8\"><title>Confirm your email</title></head>"
    "<body><p>Hi %1$s,</p><p>Use this code to confirm your email address:</p>"
    "<p style=\"font-size:20px;font-weight:600\">%2$s</p>"
    "<p><a href=\"%3$s\">Confirm my email</a></p>"
    "<p>The code is valid for %4$d minutes.</p></body></html>"
)


def outbox_rows(codes: DataFrame, pol: policy.Policy = policy.DEFAULT_POLICY) -> DataFrame:
    """Messages for rows of (token, user_id, email, username)."""
    minutes = pol.verify_ttl_seconds // 60
    url = F.concat(F.regexp_replace(F.lit(pol.domain), "/+$", ""), F.lit("/verify/"), F.col("token"))
    return codes.select(
        "token", "user_id", F.lit(pol.mail_sender).alias("sender"), F.col("email").alias("recipient"),
        F.lit(pol.mail_subject).alias("subject"), url.alias("url"),
        F.lit(minutes).cast("int").alias("expires_in"),
        F.format_string(BODY_TEMPLATE, html_escape(F.col("username")), F.col("token"), url,
                        F.lit(minutes)).alias("body"))


def verification_outbox(tokens: DataFrame, users: DataFrame,
                        pol: policy.Policy = policy.DEFAULT_POLICY) -> DataFrame:
    """One message per verify code whose user exists; codes of unknown users give none."""
    codes = tokens.filter(F.col("type") == policy.VERIFY_TOKEN).select("token", "user_id")
    u = users.select(F.col("id").alias("user_id"), "email", "username")
    return outbox_rows(codes.join(u, "user_id"), pol)
