"""Time-ordered splits of the model-ready table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast import defaults as D
from panelcast.columns import BLOCK, TARGET


def split_train_valid_test(model_ready: DataFrame, valid_block: int = D.VALID_BLOCK,
                           test_block: int = D.TEST_BLOCK) -> DataFrame:
    """History rows labelled 'train' (< valid), 'valid' and 'test'; forecast rows left out."""
    b = F.col(BLOCK)
    split = F.when(b < valid_block, "train").when(b == valid_block, "valid").when(b == test_block, "test")
    return (model_ready.filter(b <= test_block)
            .withColumns({"split": split, "label": F.col(TARGET)}).drop(TARGET))


def split_train_score(model_ready: DataFrame, forecast_block: int = D.FORECAST_BLOCK) -> DataFrame:
    """'train' for history, 'score' for the forecast block with a NULL label."""
    is_score = F.col(BLOCK) == forecast_block
    return model_ready.withColumns({
        "split": F.when(is_score, "score").otherwise("train"),
        "label": F.when(~is_score, F.col(TARGET)),
    }).drop(TARGET)


def _splits_sql() -> tuple[str, str]:
    from panelcast.plans.features import MODEL_READY_TABLE_SQL

    tvt = f"""
SELECT date_block_num, shop_id, item_id,
       CASE WHEN date_block_num < 32 THEN 'train' WHEN date_block_num = 32 THEN 'valid' ELSE 'test' END AS split,
       item_cnt_month AS label
FROM ({MODEL_READY_TABLE_SQL}) WHERE date_block_num <= 33
"""
    ts = f"""
SELECT date_block_num, shop_id, item_id,
       CASE WHEN date_block_num = 34 THEN 'score' ELSE 'train' END AS split,
       CASE WHEN date_block_num = 34 THEN NULL ELSE item_cnt_month END AS label
FROM ({MODEL_READY_TABLE_SQL})
"""
    return tvt, ts


# Oracles in DuckDB SQL over the raw tables.
SPLIT_TRAIN_VALID_TEST_SQL, SPLIT_TRAIN_SCORE_SQL = _splits_sql()
