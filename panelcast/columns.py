"""Column names shared by every stage of the pipeline."""

BLOCK = "date_block_num"
SHOP = "shop_id"
ITEM = "item_id"
DATE = "date"
PRICE = "item_price"
COUNT = "item_cnt_day"
TARGET = "item_cnt_month"
CATEGORY = "item_category_id"
REQUEST_ID = "ID"

KEY = (BLOCK, SHOP, ITEM)
PAIR = (SHOP, ITEM)
SALES_COLUMNS = (DATE, BLOCK, SHOP, ITEM, PRICE, COUNT)
