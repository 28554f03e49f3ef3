"""Formats and sentinels of the retail invoice data.

Patterns are Java regular expressions as Spark's ``rlike`` and
``regexp_replace`` use them.  ``\\z`` anchors at the very end of the text;
``$`` would also match just before a final line break, so a value such as
``"123456\\n"`` would pass as six digits.
"""

# Invoice numbers: six digits, optionally prefixed with C for a cancellation.
SIX_DIGITS = r"^[0-9]{6}\z"
CANCEL_PREFIX = r"^C[0-9]{6}\z"
CANCEL_PREFIX_CAPTURE = r"^C([0-9]{6})\z"

# Stock codes: five digits, optionally followed by one capital letter.  The
# repair's patterns only look at the end of the value, whatever precedes it.
FIVE_DIGITS = r"^[0-9]{5}\z"
ENDS_TWO_LETTERS = r"[a-zA-Z]{2}\z"
ENDS_DIGITS_LOWER = r"[0-9]{5}[a-z]\z"
ENDS_DIGITS_UPPER = r"[0-9]{5}[A-Z]\z"
ENDS_DIGITS_LETTER = r"[0-9]{5}[a-zA-Z]\z"
ENDS_DIGITS_TWO_LETTERS = r"[0-9]{5}[a-zA-Z]{2}\z"
ENDS_VALID_CODE = r"[0-9]{5}[A-Z]?\z"
# A whole stock code already in the accepted form.
VALID_CODE = r"^[0-9]{5}[A-Z]?\z"

# Invoice date text: month/day/four-digit year, one space, hour:minute with
# optional seconds; whatever follows a further single space is ignored.
INVOICE_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?( |\z)"
INVOICE_DATE_FORMAT = "M/d/yyyy H:m[:s] Z"

# ISO-8601 timestamp with a zone, as the cleansed export writes it.
ISO_TIMESTAMP_WITH_ZONE = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
)

# Sentinels the repair writes for unknown values.
UNKNOWN_CODE = "00000"
UNKNOWN_CUSTOMER = "00000"
NO_DESCRIPTION = "No Description"
PLACEHOLDER = "?"
# Apostrophe (U+0027) and double quote (U+0022), deleted from descriptions.
QUOTE_CHARS = "'\""

#: Decimal text that stands for a number, with an optional exponent; suffixes and hexadecimal don't count.
DECIMAL_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
