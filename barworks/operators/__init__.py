"""DataFrame -> DataFrame operators over bars, payloads and staging.

Operators are lazy and side-effect free; reading and writing live in
``barworks.sources`` and ``barworks.plans``.
"""
