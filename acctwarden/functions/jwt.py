"""HS256 session tokens as column expressions: signing, decoding and checks.

A token is ``H.P.S``: the unpadded base64url of a JSON header and payload,
and of the HMAC-SHA256 of ``H.P``.  The claims are ``iss``, ``exp``,
``nbf``, ``iat``, ``userID`` and ``isEmailVerified``.  Parsing goes through
the VARIANT type so a claim of the wrong JSON type is seen as such rather
than silently converted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctwarden.functions.crypto import b64url, b64url_decode, b64url_text, hmac_sha256

# base64url of {"alg":"HS256","typ":"JWT"}, the header of every issued token.
HEADER_JSON = '{"alg":"HS256","typ":"JWT"}'

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
NUMBER_TYPES = INTEGER_TYPES + ("FLOAT", "DOUBLE")


def sign(iss: Column, exp: Column, nbf: Column, iat: Column, user_id: Column,
         verified: Column, ipad: Column, opad: Column) -> Column:
    """Compact JWT text; the ``userID`` claim is left out when it is 0."""
    payload = F.to_json(F.struct(
        iss.alias("iss"), exp.alias("exp"), nbf.alias("nbf"), iat.alias("iat"),
        F.when(user_id != 0, user_id).alias("userID"), verified.alias("isEmailVerified")))
    signing_input = F.concat(b64url_text(F.lit(HEADER_JSON)), F.lit("."), b64url_text(payload))
    signature = b64url(hmac_sha256(ipad, opad, F.encode(signing_input, "UTF-8")))
    return F.concat(signing_input, F.lit("."), signature)


def _kind(v: Column, path: str) -> Column:
    """Type name of a JSON member: STRING, BIGINT, DECIMAL(..), BOOLEAN, OBJECT<..>, VOID; null if absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _is_number(kind: Column) -> Column:
    return kind.isin(*NUMBER_TYPES) | kind.startswith("DECIMAL")


def _absent(kind: Column) -> Column:
    return kind.isNull() | (kind == "VOID")


def with_decoded(df: DataFrame, jwt_col: str, prefix: str = "_c_") -> DataFrame:
    """Add the decoded parts, checks and claims of the token in ``jwt_col``.

    Columns (with ``prefix``): ``malformed`` (not three base64url parts,
    header or payload not an object, or a claim of the wrong JSON type),
    ``alg_ok``, ``signing_input``, ``sig`` (decoded signature bytes) and the
    claims ``iss``, ``exp``, ``nbf``, ``iat``, ``user_id``,
    ``is_email_verified``.  Each heavy step is its own projection so the
    optimizer evaluates it once per row.
    """
    p = prefix

    def c(name):
        return F.col(p + name)

    df = df.withColumns({p + "parts": F.split(F.coalesce(F.col(jwt_col), F.lit("")), r"\.", -1)})
    df = df.withColumns({p + "hb": b64url_decode(F.get(c("parts"), 0)),
                         p + "pb": b64url_decode(F.get(c("parts"), 1)),
                         p + "sig": b64url_decode(F.get(c("parts"), 2))})
    df = df.withColumns({p + "hv": F.try_parse_json(c("hb").cast("string")),
                         p + "pv": F.try_parse_json(c("pb").cast("string"))})
    df = df.withColumns({p + "kinds": F.struct(
        F.schema_of_variant(c("hv")).alias("header"), F.schema_of_variant(c("pv")).alias("payload"),
        _kind(c("hv"), "$.alg").alias("alg"),
        *[_kind(c("pv"), f"$.{k}").alias(k) for k in ("iss", "exp", "nbf", "iat", "userID",
                                                       "isEmailVerified")])})

    def k(name):
        return F.col(p + "kinds")[name]

    types_ok = (
        (_absent(k("iss")) | (k("iss") == "STRING"))
        & (_absent(k("exp")) | _is_number(k("exp")))
        & (_absent(k("nbf")) | _is_number(k("nbf")))
        & (_absent(k("iat")) | _is_number(k("iat")))
        & (_absent(k("userID")) | (k("userID").isin(*INTEGER_TYPES)
                                   & (F.try_variant_get(c("pv"), "$.userID", "bigint") >= 0)))
        & (_absent(k("isEmailVerified")) | (k("isEmailVerified") == "BOOLEAN"))
    )
    well_formed = (
        (F.size(c("parts")) == 3) & c("hb").isNotNull() & c("pb").isNotNull() & c("sig").isNotNull()
        & F.coalesce(k("header").startswith("OBJECT"), F.lit(False))
        & F.coalesce(k("payload").startswith("OBJECT"), F.lit(False))
        & F.coalesce(types_ok, F.lit(False))
    )
    alg_ok = F.coalesce((k("alg") == "STRING") & (F.try_variant_get(c("hv"), "$.alg", "string") == "HS256"),
                        F.lit(False))

    def claim(name, path, typ):
        return F.when(~_absent(k(name)), F.try_variant_get(c("pv"), path, typ))

    return df.withColumns({
        p + "malformed": ~well_formed,
        p + "alg_ok": alg_ok,
        p + "signing_input": F.concat(F.get(c("parts"), 0), F.lit("."), F.get(c("parts"), 1)),
        p + "iss": claim("iss", "$.iss", "string"),
        p + "exp": claim("exp", "$.exp", "double"),
        p + "nbf": claim("nbf", "$.nbf", "double"),
        p + "iat": claim("iat", "$.iat", "double"),
        p + "user_id": claim("userID", "$.userID", "bigint"),
        p + "is_email_verified": claim("isEmailVerified", "$.isEmailVerified", "boolean"),
    }).drop(p + "parts", p + "hb", p + "pb", p + "hv", p + "pv", p + "kinds")


def named_user(token: Column) -> Column:
    """The integer ``userID`` in a token's payload, whether or not the token is valid; else null."""
    payload = F.try_parse_json(b64url_decode(F.get(F.split(token, r"\.", -1), F.lit(1))).cast("string"))
    whole = F.schema_of_variant(payload).startswith("OBJECT") & _kind(payload, "$.userID").isin(*INTEGER_TYPES)
    return F.when(whole, F.try_variant_get(payload, "$.userID", "bigint"))


def first_failure(prefix: str, ts_seconds: Column, issuer: Column,
                  ipad: Column, opad: Column) -> Column:
    """The first failing check of a decoded token at ``ts_seconds``, or null when valid.

    Order: malformed, bad_alg, bad_signature, no_exp, expired (at or after
    exp), future_iat, not_yet_valid, bad_issuer.  Absent iat and nbf pass.
    """
    claims = {n: F.col(prefix + n) for n in ("malformed", "alg_ok", "signing_input", "sig", "iss",
                                             "exp", "nbf", "iat")}
    expected = hmac_sha256(ipad, opad, F.encode(claims["signing_input"], "UTF-8"))
    t = ts_seconds.cast("double")
    return (
        F.when(claims["malformed"], F.lit("malformed"))
        .when(~claims["alg_ok"], F.lit("bad_alg"))
        .when(ipad.isNull() | ~F.coalesce(claims["sig"] == expected, F.lit(False)),
              F.lit("bad_signature"))
        .when(claims["exp"].isNull(), F.lit("no_exp"))
        .when(t >= claims["exp"], F.lit("expired"))
        .when(F.coalesce(claims["iat"] > t, F.lit(False)), F.lit("future_iat"))
        .when(F.coalesce(claims["nbf"] > t, F.lit(False)), F.lit("not_yet_valid"))
        .when(~F.coalesce(claims["iss"] == issuer, F.lit(False)), F.lit("bad_issuer"))
    )
