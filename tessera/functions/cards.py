"""The check-digit test of card numbers as a function for SQL."""

from tessera.sql import SqlFunction

# From the right, every second digit counts double, less 9 where that exceeds 9; the sum must end in 0.
PASSES_CHECK_DIGIT = SqlFunction(
    "passes_check_digit", "card STRING", "BOOLEAN",
    r"""CASE WHEN card IS NULL THEN NULL
        WHEN regexp_replace(card, '(?U)\\s', '') NOT RLIKE '^[0-9]{12,19}$' THEN false
        ELSE aggregate(
          transform(split(reverse(regexp_replace(card, '(?U)\\s', '')), ''), (digit, k) -> struct(instr('123456789', digit) AS digit, k % 2 AS doubled)),
          0, (total, d) -> total + d.digit * (1 + d.doubled) - IF(d.doubled = 1 AND d.digit > 4, 9, 0)) % 10 = 0
        END""",
)
