"""acctwarden: account and token data jobs on Spark.

The package decides registration, login and email-verification requests in
bulk or as streams, maintains the ``users`` and ``tokens`` tables, checks and
issues signed session tokens, audits request logs and answers key-value
changelog questions.  Every job is a function from DataFrames to DataFrames
built on Spark SQL, so Catalyst plans and distributes the work.

Sub-packages:

* ``sources``   - declared schemas, typed reads, schema evolution, writers.
* ``functions`` - column expressions: validation rules, HMAC/JWT, hashers,
                  code generators, JSON and HTML text helpers.
* ``operators`` - table operators: lookups, inserts, deletes, constraint
                  checks, token redemption and issue, sessions, changelog.
* ``plans``     - account jobs (register, verify, login, mixed log) and the
                  reports built on them; ``plans.runs`` reads tables from a
                  folder and returns each job's main result.
* ``streaming`` - Structured Streaming versions of the jobs.
"""

from acctwarden.policy import Policy, DEFAULT_POLICY

__all__ = ["Policy", "DEFAULT_POLICY"]
