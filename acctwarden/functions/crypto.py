"""HMAC-SHA256, base64url, password hashers and code generators.

HMAC is RFC 2104 built from two ``sha2`` calls; the padded inner and outer
keys are derived once per signing-key row (``prepare_keys``) so each data
row costs two SHA-256 digests and the secret never becomes a literal in a
query plan.  Hashers and generators are small objects so jobs can take a
production implementation while tests use deterministic stand-ins.
"""

from __future__ import annotations

import os
import uuid

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

BLOCK = 64  # SHA-256 block size in bytes


def _xor_block(key_block: Column, pad: int) -> Column:
    """The 64-byte block XOR a repeated pad byte, four bytes (one 32-bit word) at a time."""
    hexed = F.hex(key_block)
    word = int(f"{pad:02x}" * 4, 16)
    parts = [F.lpad(F.hex(F.conv(F.substr(hexed, F.lit(8 * i + 1), F.lit(8)), 16, 10).cast("long")
                          .bitwiseXOR(F.lit(word))), 8, "0") for i in range(BLOCK // 4)]
    return F.unhex(F.concat(*parts))


def prepare_keys(keys: DataFrame, secret_col: str = "secret") -> DataFrame:
    """Replace the secret of each key row by its padded HMAC inner and outer keys."""
    raw = F.encode(F.col(secret_col), "UTF-8")
    shortened = F.when(F.octet_length(raw) > BLOCK, F.unhex(F.sha2(raw, 256))).otherwise(raw)
    block = F.concat(shortened, F.unhex(F.repeat(F.lit("00"), F.lit(BLOCK) - F.octet_length(shortened))))
    return (keys.withColumn("_block", block)
            .withColumn("ipad", _xor_block(F.col("_block"), 0x36))
            .withColumn("opad", _xor_block(F.col("_block"), 0x5C))
            .drop("_block", secret_col))


def hmac_sha256(ipad: Column, opad: Column, message: Column) -> Column:
    """HMAC-SHA256 of ``message`` (binary) with prepared pads; binary result."""
    inner = F.unhex(F.sha2(F.concat(ipad, message), 256))
    return F.unhex(F.sha2(F.concat(opad, inner), 256))


def b64url(data: Column) -> Column:
    """Unpadded base64url text of binary data."""
    return F.translate(F.base64(data), "+/=\r\n", "-_")


def b64url_text(text: Column) -> Column:
    return b64url(F.encode(text, "UTF-8"))


def b64url_decode(part: Column) -> Column:
    """Bytes of unpadded base64url text, or null when it is not that."""
    n = F.length(part)
    ok = part.rlike(r"\A[A-Za-z0-9_-]*\z") & (n % 4 != 1)
    padded = F.concat(F.translate(part, "-_", "+/"), F.repeat(F.lit("="), (F.lit(4) - n % 4) % 4))
    return F.when(ok, F.try_to_binary(padded, F.lit("base64")))


# ---------------------------------------------------------------- hashers

class TestHasher:
    """Deterministic stand-in, not secure: 'test:' + lowercase hex MD5 of the UTF-8 password."""

    def hash(self, password: Column) -> Column:
        return F.concat(F.lit("test:"), F.md5(F.encode(password, "UTF-8")))

    def verify(self, password: Column, stored: Column) -> Column:
        return self.hash(password) == stored


@pandas_udf(T.StringType())
def _scrypt_hash(passwords: pd.Series) -> pd.Series:
    import hashlib

    out = []
    for p in passwords:
        if p is None:
            out.append(None)
            continue
        salt = os.urandom(16)
        digest = hashlib.scrypt(p.encode("utf-8"), salt=salt, n=2 ** 14, r=8, p=1, dklen=32)
        out.append("scrypt$" + salt.hex() + "$" + digest.hex())
    return pd.Series(out, dtype=object)


@pandas_udf(T.BooleanType())
def _scrypt_verify(passwords: pd.Series, stored: pd.Series) -> pd.Series:
    import hashlib
    import hmac

    out = []
    for p, s in zip(passwords, stored):
        if p is None or s is None or not s.startswith("scrypt$"):
            out.append(False)
            continue
        _, salt, digest = s.split("$", 2)
        got = hashlib.scrypt(p.encode("utf-8"), salt=bytes.fromhex(salt), n=2 ** 14, r=8, p=1, dklen=32)
        out.append(hmac.compare_digest(got.hex(), digest))
    return pd.Series(out, dtype=bool)


class ScryptHasher:
    """Salted scrypt (n=2^14, r=8, p=1) in Arrow-batched Python workers.

    Costly by design: jobs call it only on rows that need a hash (winning
    registrations, logins that matched an account).
    """

    def hash(self, password: Column) -> Column:
        return _scrypt_hash.asNondeterministic()(password)

    def verify(self, password: Column, stored: Column) -> Column:
        return _scrypt_verify(password, stored)


# ------------------------------------------------------- code generators

def _random_codes(digits: int):
    low, span = 10 ** (digits - 1), 9 * 10 ** (digits - 1)

    @pandas_udf(T.StringType())
    def draw(keys: pd.Series) -> pd.Series:
        n = len(keys)
        # Rejection sampling over 64-bit words from the OS entropy pool keeps
        # the draw uniform over the span.
        limit = (2 ** 64 // span) * span
        picked = np.empty(0, dtype=np.uint64)
        while picked.size < n:
            words = np.frombuffer(os.urandom(8 * (n - picked.size + 8)), dtype=np.uint64)
            picked = np.concatenate([picked, words[words < np.uint64(limit)]])
        values = picked[:n] % np.uint64(span) + np.uint64(low)
        return pd.Series(values.astype(str), dtype=object)

    return draw.asNondeterministic()


@pandas_udf(T.StringType())
def _random_uuids(keys: pd.Series) -> pd.Series:
    return pd.Series([str(uuid.uuid4()) for _ in range(len(keys))], dtype=object)


class RandomCodes:
    """Secure random codes: n decimal digits without a leading zero, and UUIDs.

    Nondeterministic: write the drawn values once before several outputs read them.
    """

    deterministic = False

    def code(self, key: Column, digits: int, round_no: int = 1) -> Column:
        return _random_codes(digits)(key)

    def uuid(self, key: Column, round_no: int = 1) -> Column:
        return _random_uuids.asNondeterministic()(key)


class FixtureCodes:
    """Deterministic stand-in, not secure.

    The first 15 hex digits of SHA-256('fixture:<key>') as an integer, reduced
    to the n-digit range; a redraw round r > 1 hashes 'fixture:<key>:<r>'.
    """

    deterministic = True

    def _word(self, key: Column, round_no: int) -> Column:
        text = F.concat(F.lit("fixture:"), key.cast("string"))
        if round_no > 1:
            text = F.concat(text, F.lit(f":{round_no}"))
        return F.conv(F.substr(F.sha2(text, 256), F.lit(1), F.lit(15)), 16, 10).cast("long")

    def code(self, key: Column, digits: int, round_no: int = 1) -> Column:
        low, span = 10 ** (digits - 1), 9 * 10 ** (digits - 1)
        return (self._word(key, round_no) % span + low).cast("string")

    def uuid(self, key: Column, round_no: int = 1) -> Column:
        h = F.sha2(F.concat(F.lit("fixture-uuid:"), key.cast("string"), F.lit(f":{round_no}")), 256)
        return F.concat_ws("-", F.substr(h, F.lit(1), F.lit(8)), F.substr(h, F.lit(9), F.lit(4)),
                           F.concat(F.lit("4"), F.substr(h, F.lit(14), F.lit(3))),
                           F.concat(F.lit("a"), F.substr(h, F.lit(18), F.lit(3))),
                           F.substr(h, F.lit(21), F.lit(12)))
