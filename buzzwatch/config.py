"""Constants shared by every job."""

# Length of one tick, the unit of the running mean, in seconds.
TICK_SECONDS = 5

# Languages kept by the language filter, compared exactly with the feed's tag.
DEFAULT_LANGUAGES = ("en", "es")

# How late (received_at - created_at) a status may arrive, in seconds.
LATENESS_SECONDS = 6 * 3600

# A word character: a Unicode letter, a decimal digit or the underscore.
WORD_CHAR = r"[\p{L}\p{Nd}_]"

# A word boundary: exactly one of the two characters meeting there is a word
# character, the ends of the string counting as non-word.
WORD_BOUNDARY = rf"(?:(?<={WORD_CHAR})(?!{WORD_CHAR})|(?<!{WORD_CHAR})(?={WORD_CHAR}))"

# Line terminators: a text holding one never matches in single-line mode.
LINE_TERMINATOR = r"[\n\r\x{85}\x{2028}\x{2029}]"

# Discriminators of the rule and notification tables.
BRAND_RULE = "BrandRule"
PRODUCT_RULE = "ProductRule"
BRAND_NOTIFICATION = "BrandNotification"
PRODUCT_NOTIFICATION = "ProductNotification"
