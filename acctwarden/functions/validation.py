"""Field rules of the request validators, as JVM-side column expressions.

Every rule reads a null as the empty string.  A rule returns a nullable
``struct<field, message>``: null when the field passes.  ``details`` packs
the failures of several rules into one array in a fixed order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from acctwarden import policy

# Email grammar: dot-separated atoms of letters, digits and the RFC 5322
# atom symbols, '@', then two or more dot-separated labels of letters,
# digits and inner hyphens, the last label two or more letters.
EMAIL_ATOM = r"[A-Za-z0-9!#$%&'*+/=?^_`{|}~-]+"
EMAIL_LABEL = r"[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?"
EMAIL_PATTERN = (
    r"\A" + EMAIL_ATOM + r"(?:\." + EMAIL_ATOM + r")*@(?:" + EMAIL_LABEL + r"\.)+[A-Za-z]{2,}\z"
)
# The same grammar in two flat steps, as nested repeats overflow the stack on
# very long input: the characters of each part, and what may not stand there.
EMAIL_CHARACTERS = r"\A[A-Za-z0-9!#$%&'*+/=?^_`{|}~.-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"
BAD_LOCAL_PART = r"\A\.|\.\.|\.\z"
BAD_DOMAIN = r"\A[.-]|\.\.|-\.|\.-"
# A numeric code: optional sign, then one or more ASCII digits, nothing else.
CODE_PATTERN = r"\A[+-]?[0-9]+\z"
# Only Unicode white space (or nothing).
BLANK_PATTERN = r"(?U)\A\s*\z"


def _failure(field: str, message: Column | str) -> Column:
    if not isinstance(message, Column):
        message = F.lit(message)
    return F.struct(F.lit(field).alias("field"), message.alias("message"))


def username_failure(username: Column) -> Column:
    u = F.coalesce(username, F.lit(""))
    n = F.char_length(u)
    bad = u.rlike(BLANK_PATTERN) | (n < policy.MIN_USERNAME_LEN) | (n > policy.MAX_USERNAME_LEN)
    return F.when(bad, _failure("username", policy.USERNAME_MESSAGE))


def email_ok(email: Column) -> Column:
    e = F.coalesce(email, F.lit(""))
    return (e.rlike(EMAIL_CHARACTERS) & ~F.substring_index(e, "@", 1).rlike(BAD_LOCAL_PART)
            & ~F.substring_index(e, "@", -1).rlike(BAD_DOMAIN))


def email_failure(email: Column) -> Column:
    e = F.coalesce(email, F.lit(""))
    return F.when(~email_ok(e),
                  _failure("email", F.format_string(policy.EMAIL_MESSAGE_FORMAT, e)))


def password_failure(password: Column) -> Column:
    p = F.coalesce(password, F.lit(""))
    return F.when(F.char_length(p) < policy.MIN_PASSWORD_LEN,
                  _failure("password", policy.PASSWORD_MESSAGE))


def code_ok(code: Column) -> Column:
    return F.coalesce(code, F.lit("")).rlike(CODE_PATTERN)


def code_failure(code: Column) -> Column:
    return F.when(~code_ok(code), _failure("code", policy.CODE_MESSAGE))


def details(*failures: Column) -> Column:
    """Array of the non-null failures, in argument order; empty when all pass."""
    return F.array_compact(F.array(*failures))


def registration_details(df_email: Column, df_password: Column, df_username: Column) -> Column:
    return details(username_failure(df_username), email_failure(df_email),
                   password_failure(df_password))


def login_details(df_email: Column, df_password: Column) -> Column:
    return details(email_failure(df_email), password_failure(df_password))


def password_too_long(password: Column) -> Column:
    """bcrypt refuses inputs over 72 UTF-8 bytes."""
    return F.octet_length(F.coalesce(password, F.lit(""))) > policy.MAX_PASSWORD_BYTES
