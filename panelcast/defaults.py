"""Domain constants of the forecasting pipeline, gathered in one place.

Every operator takes these as keyword defaults, so a caller can override any of
them without touching the code.
"""

# Strict bounds a daily sales row must meet to survive cleaning.
PRICE_LOWER = 0.0
PRICE_UPPER = 100000.0
COUNT_UPPER = 1000.0
# Daily quantities below this value (returns, fractions) are set to 0.
RETURN_BELOW = 1.0

# Duplicate shops and the shop each one is merged into.
SHOP_MERGES = {0: 57, 1: 58, 11: 10, 40: 39}

# Monthly targets and forecasts are clipped to this range.
CLIP_LOWER = 0.0
CLIP_UPPER = 20.0

# Whole shop names rewritten before parsing, to join a two-word city.
SHOP_NAME_FIXES = {'Сергиев Посад ТЦ "7Я"': 'СергиевПосад ТЦ "7Я"'}
# Venue words kept as the shop category; any other second word becomes OTHER.
SHOP_VENUES = ("ТЦ", "ТРК", "ТРЦ", "ТК")
# Label for values outside an allow-list or inside a deny-list.
OTHER = "etc"

# First words of category names that are renamed before the allow-list applies.
CATEGORY_TYPE_RENAMES = {"Игровые": "Игры", "Аксессуары": "Игры", "PC": "Музыка"}
# Category types that are kept; any other becomes OTHER.
CATEGORY_TYPES = ("Игры", "Карты", "Кино", "Книги", "Музыка", "Подарки", "Программы", "Служебные", "Чистые")

# Characters kept by name normalisation; every other run becomes one space.
NAME_KEEP_CLASS = "A-Za-z0-9А-Яа-я"
# Platform spellings folded into one value (whole values only). Keys mix
# Latin and Cyrillic letters: "pс" is Latin p + Cyrillic es, "рс" and "рs3"
# start with Cyrillic er.
PLATFORM_ALIASES = {"x360": "xbox 360", "xbox360": "xbox 360"}
PLATFORM_FOLDS = {"pc": "pc", "pс": "pc", "рс": "pc", "рs3": "ps3"}
# Platform tokens that carry no platform and become OTHER.
PLATFORM_DENY = (
    "5c5", "5c7", "5f4", "6dv", "6jv", "6l6", "android", "hm3", "j72", "kf6",
    "kf7", "kg4", "ps2", "s3v", "s4v", "англ", "русская", "только", "цифро",
)
# Platform for an empty first token, and the prefix length kept for xbox names.
EMPTY_PLATFORM = "mac"
XBOX_PREFIX_LENGTH = 8
# Marker for a name without the bracket or parenthesis a tag needs.
NO_TAG = "0"

# Panel rows that one task holds.
PANEL_ROWS_PER_TASK = 1_000_000
# Sales rows that one task adds up per month, shop and item.
SALES_ROWS_PER_TASK = 1_000_000

# Days of each calendar month, January first; February is always 28.
DAYS_IN_MONTH = (31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)

# Time layout of the panel: history blocks, then the forecast block.
FIRST_BLOCK = 0
LAST_HISTORY_BLOCK = 33
FORECAST_BLOCK = 34
# Rows at or below this block are warm-up months cut before modelling.
WARMUP_LAST_BLOCK = 3
# Dense splits: train below VALID_BLOCK, then one validation and one test month.
VALID_BLOCK = 32
TEST_BLOCK = 33

# Sparse lag dataset: lag depth, default range and target zero share.
LAGS = (1, 2, 3)
SPARSE_FIRST = 3
SPARSE_LAST = 34
ZERO_SHARE = 0.866
PADDING_SEED = 42
# Half-open block ranges of the sparse dataset exports.
# The dataset starts at SPARSE_FIRST; the other bounds count back from the forecast month.
SPARSE_RANGES = (("train", None, 11), ("valid", 11, 1), ("test", 1, 0), ("final_train", None, 0))

# Boosted trees: 100 trees of depth 3 at learning rate 0.1 with squared loss.
GBT_TREES = 100
GBT_DEPTH = 3
GBT_LEARNING_RATE = 0.1
MODEL_SEED = 42
# Folded training rows that one task of a fit goes through.
FIT_ROWS_PER_TASK = 25_000
RIDGE_ALPHA = 1.0

# Largest row count a side may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000
