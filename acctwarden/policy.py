"""Service rules that jobs share: lengths, lifetimes, messages and mail fields."""

from __future__ import annotations

from dataclasses import dataclass

# Field limits of the account service: username 4..50 code points, password
# at least 8 code points, and the 72-byte input limit of bcrypt hashing.
MIN_USERNAME_LEN = 4
MAX_USERNAME_LEN = 50
MIN_PASSWORD_LEN = 8
MAX_PASSWORD_BYTES = 72

# Token types and lifetimes in seconds: verify codes 15 min, reset tokens
# 5 min, access sessions 1 h, refresh sessions 7 days.
VERIFY_TOKEN = "verify_token"
RESET_TOKEN = "reset_token"
REFRESH_TOKEN = "refresh_token"
VERIFY_TTL_SECONDS = 15 * 60
RESET_TTL_SECONDS = 5 * 60
ACCESS_TTL_SECONDS = 3600
REFRESH_TTL_SECONDS = 7 * 24 * 3600
VERIFY_CODE_DIGITS = 6

# Outcome label -> (status, message) of every refusal and success.
OUTCOMES = {
    "created": (201, None),
    "ok": (200, None),
    "validation_failed": (400, "Validation failed"),
    "wrong_type": (400, None),
    "invalid_body": (400, "Invalid request body"),
    "already_verified": (400, "Email is already verified"),
    "token_mismatch": (400, "Token does not match user or type"),
    "header_missing": (401, "Authorization header missing"),
    "header_malformed": (401, "Invalid authorization header format"),
    "session_invalid": (401, "Token is not valid"),
    "unverified": (401, "Email is not verified"),
    "bad_credentials": (401, "Invalid email or password"),
    "token_not_found": (404, "Token not found"),
    "email_taken": (409, "User with email already exists"),
    "user_insert_failed": (500, ""),
    "token_issue_failed": (500, ""),
    "error": (500, "Internal Server Error"),
}

# Validation detail messages per field.
USERNAME_MESSAGE = "Username must be between 4 and 50 characters"
EMAIL_MESSAGE_FORMAT = 'Invalid email address: "%s"'
PASSWORD_MESSAGE = "Password must be at least 8 characters long"
CODE_MESSAGE = "Invalid verification code"


@dataclass(frozen=True)
class Policy:
    """Parameters a deployment may change; defaults are the service's own."""

    verify_code_digits: int = VERIFY_CODE_DIGITS
    verify_ttl_seconds: int = VERIFY_TTL_SECONDS
    reset_ttl_seconds: int = RESET_TTL_SECONDS
    domain: str = "http://localhost:8080"
    mail_sender: str = "no-reply@localhost"
    mail_subject: str = "Email verification"
    require_verified: bool = False


DEFAULT_POLICY = Policy()
