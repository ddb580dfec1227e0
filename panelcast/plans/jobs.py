"""Runnable jobs. Each takes a session and the folder holding the raw tables
and returns its result as a DataFrame; jobs that store tables write them under
the session's workspace (see ``panelcast.session.workspace``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import defaults as D
from panelcast.columns import BLOCK, CATEGORY, ITEM, KEY, SHOP, TARGET
from panelcast.operators import aggregates as A
from panelcast.operators import dimensions as DIM
from panelcast.operators import launches as LA
from panelcast.operators import lookalikes as LK
from panelcast.operators import panel as P
from panelcast.operators.encodings import ENCODINGS, lagged_mean_encoding
from panelcast.operators import seasonality as SE
from panelcast.operators.trends import panel_price_trend
from panelcast.operators.trends import revenue_trend as shop_revenue_trend
from panelcast.plans import stages as S
from panelcast.plans.features import model_ready, panel_calendar
from panelcast.sources import tables as TB
from panelcast.sources.sinks import stage_write

# Stage one: cleaning and dimensions ------------------------------------------------


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sales: outliers dropped, returns zeroed, duplicate shops merged; stored."""
    return stage_write(S.cleaned_sales(spark, data_dir), "sales")


def clean_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with merged shops, every ID kept; stored."""
    return stage_write(S.cleaned_requests(spark, data_dir), "requests")


def shop_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_write(DIM.shop_dimension(S.shops(spark, data_dir)), "shops")


def category_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_write(DIM.category_dimension(S.categories(spark, data_dir)), "categories")


def item_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_write(DIM.item_dimension(S.items(spark, data_dir)), "items")


def preprocess_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four cleaners, store their five tables and report each table's row count."""
    outputs = {
        "sales": clean_sales(spark, data_dir),
        "requests": clean_requests(spark, data_dir),
        "shops": shop_dimension(spark, data_dir),
        "categories": category_dimension(spark, data_dir),
        "items": item_dimension(spark, data_dir),
    }
    rows = [(name, int(df.count())) for name, df in outputs.items()]
    return spark.createDataFrame(rows, "output_table string, row_count bigint")


def shop_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return DIM.shop_attributes(S.shops(spark, data_dir))


def category_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return DIM.category_attributes(S.categories(spark, data_dir))


def item_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return DIM.item_tags(S.items(spark, data_dir))


def item_name_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return DIM.item_name_clean(S.items(spark, data_dir))


def item_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return DIM.item_platform(S.items(spark, data_dir))


def new_item_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each catalogue item that never sold, the five sold items with the most similar names."""
    items = S.items(spark, data_dir)
    sold = S.cleaned_sales(spark, data_dir).select(ITEM).distinct().checkpoint(eager=True)
    return LK.item_lookalikes(items.join(sold, ITEM, "left_anti"), items.join(sold, ITEM, "left_semi"))


def item_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of an item's name, weighted by how rare it is in the catalogue."""
    return LK.item_text_features(S.items(spark, data_dir))


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code of each distinct platform string: its rank in code-point order."""
    return DIM.label_encode(DIM.item_platform(S.items(spark, data_dir)), "platform")


# Aggregates -------------------------------------------------------------------------


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.monthly_sales(S.cleaned_sales(spark, data_dir))


def monthly_price_and_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.monthly_price_and_sales(TB.read_sales(spark, data_dir))


def duplicate_shop_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of shops that are probably one shop under two ids, with the id to keep."""
    from panelcast.operators.duplicate_shops import duplicate_shops

    return duplicate_shops(S.shops(spark, data_dir), TB.read_sales(spark, data_dir))


def category_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each item category sells in each month of the year, relative to its trend."""
    return SE.category_seasonality(S.cleaned_sales(spark, data_dir), S.items(spark, data_dir),
                                   S.history_end(spark, data_dir))


def item_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.item_avg_price(S.cleaned_sales(spark, data_dir))


def item_month_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.item_month_avg_price(S.cleaned_sales(spark, data_dir))


def shop_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.shop_month_revenue(S.cleaned_sales(spark, data_dir))


def shop_avg_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.shop_avg_revenue(A.shop_month_revenue(S.cleaned_sales(spark, data_dir)))


# Panel ------------------------------------------------------------------------------


def full_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense month x shop x item panel plus the forecast month's requested pairs; stored."""
    return S.stored_panel(spark, data_dir)


def period_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.period_grid(A.monthly_sales(S.cleaned_sales(spark, data_dir)).checkpoint(eager=True))


def grid_size_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.grid_size_per_month(S.cleaned_sales(spark, data_dir))


def panel_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` panel rows in key order (a top-n sort, not a full sort)."""
    return S.stored_panel(spark, data_dir).orderBy(*KEY).limit(n)


def next_period_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.next_period_join(A.monthly_sales(S.cleaned_sales(spark, data_dir)))


def _panel_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.panel_with_history(spark, data_dir, S.stored_facts(spark, data_dir), codes=False)[0]


def panel_target_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _panel_with_history(spark, data_dir).select(*KEY, *[P.target_lag(k).alias(f"{TARGET}_lag_{k}") for k in D.LAGS])


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _panel_with_history(spark, data_dir).withColumns(panel_calendar()).select(
        *KEY, "month", "days", "item_shop_first_sale", "item_first_sale")


def enrich_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows with shop, item and category codes; stored."""
    return S.stored_enriched_panel(spark, data_dir)


def _mean_encoding(name: str):
    prefix, group, lags = next(e for e in ENCODINGS if e[0] == name)

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        needs_dims = any(g in (CATEGORY, "subtype_code", "shop_city") for g in group)
        out = lagged_mean_encoding(*S.panel_with_history(spark, data_dir, S.stored_facts(spark, data_dir), codes=needs_dims), prefix, group, lags)
        return out.select(*KEY, *[f"{prefix}_lag_{k}" for k in lags])

    job.__name__ = f"mean_enc_{name}"
    job.__doc__ = f"Lagged mean target per block and {', '.join(group) or 'month'}, through the pair's own rows."
    return job


mean_enc_month = _mean_encoding("date_avg_item_cnt")
mean_enc_item = _mean_encoding("date_item_avg_item_cnt")
mean_enc_shop = _mean_encoding("date_shop_avg_item_cnt")
mean_enc_category = _mean_encoding("date_cat_avg_item_cnt")
mean_enc_shop_category = _mean_encoding("date_shop_cat_avg_item_cnt")
mean_enc_shop_subtype = _mean_encoding("date_shop_subtype_avg_item_cnt")
mean_enc_city = _mean_encoding("date_city_avg_item_cnt")
mean_enc_item_city = _mean_encoding("date_item_city_avg_item_cnt")
mean_enc_shop_item = _mean_encoding("date_shop_item_avg_item_cnt")


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return _panel_with_history(spark, data_dir).select(*KEY, panel_price_trend().alias("delta_price_lag"))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return _panel_with_history(spark, data_dir).select(*KEY, shop_revenue_trend().alias("delta_revenue_lag_1"))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 33-column feature table; stored."""
    return S.stored_features(spark, data_dir)


def feature_table_cutoff(spark: SparkSession, data_dir: str, held_out_from: int | None = None) -> DataFrame:
    """The feature table with price and revenue baselines from the months before ``held_out_from``; stored.

    Unless given, the last two months of sales are held out, as in the training split.
    """
    first = S.history_end(spark, data_dir) - 1 if held_out_from is None else held_out_from
    return S.stored_features(spark, data_dir, trend_last_block=first - 1, table="features_cutoff")


def model_ready_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table without warm-up months, count lags zero-filled; stored."""
    return stage_write(_model_ready_plan(spark, data_dir), "model_ready")


# Forecasts ----------------------------------------------------------------------------


def previous_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's raw quantity of the last history month, clipped; submission stored."""
    from panelcast.models.baseline import previous_value_forecast as forecast
    from panelcast.sources.sinks import submission_write

    out = forecast(TB.read_sales(spark, data_dir), TB.read_requests(spark, data_dir),
                   S.history_end(spark, data_dir)).checkpoint(eager=True)
    submission_write(out, "submission_previous_value")
    return out


def new_item_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests for items that never sold, forecast from the first month of earlier items like them."""
    monthly = A.monthly_sales(S.cleaned_sales(spark, data_dir)).checkpoint(eager=True)
    return LA.new_item_forecast(monthly, S.cleaned_requests(spark, data_dir), S.items(spark, data_dir))


def backtest_previous_value(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelcast.models.baseline import backtest_previous_value as backtest

    panel = _panel_with_history(spark, data_dir).withColumn(f"{TARGET}_lag_1", P.target_lag(1))
    return backtest(panel, last_block=S.history_end(spark, data_dir))


# Profiles and data quality -------------------------------------------------------------


def rows_per_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelcast.operators.profile import rows_per_shop as op

    return op(TB.read_sales(spark, data_dir))


def rows_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelcast.operators.profile import rows_per_period as op

    return op(TB.read_sales(spark, data_dir))


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelcast.operators.profile import distinct_keys as op

    return op(TB.read_sales(spark, data_dir))


def last_period(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelcast.operators.profile import last_period as op

    return op(TB.read_sales(spark, data_dir))


def describe_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelcast.operators.profile import describe

    return describe(TB.read_sales(spark, data_dir))


def approx_describe_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelcast.operators.profile import approx_describe

    return approx_describe(TB.read_sales(spark, data_dir))


def approx_items_per_shop_month(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelcast.operators.profile import approx_items_per_shop_month as op

    return op(S.cleaned_sales(spark, data_dir))


def repeated_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows occurring more than once; NaN is kept distinct from NULL here."""
    from panelcast.operators.profile import repeated_rows

    return repeated_rows(TB.read_sales(spark, data_dir, nan_as_null=False))


def sales_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with its failure reason; passing rows and quarantined rows are stored apart."""
    import logging

    from panelcast.operators.validation import reason_counts, validate_sales
    from panelcast.sources.sinks import write_parquet

    validated = stage_write(validate_sales(TB.read_sales(spark, data_dir, nan_as_null=False)), "sales_validated")
    write_parquet(validated.filter(F.col("reason").isNull()).drop("reason"), "sales_accepted")
    write_parquet(validated.filter(F.col("reason").isNotNull()), "sales_quarantine")
    for row in reason_counts(validated).collect():
        logging.getLogger("panelcast").info("quarantined %s rows: %s", row["reason"], row["rows"])
    return validated


def requests_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelcast.operators.validation import validate_requests

    return validate_requests(TB.read_requests(spark, data_dir), TB.read_items(spark, data_dir))


def reference_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelcast.operators.validation import integrity_report

    return integrity_report(TB.read_sales(spark, data_dir), TB.read_requests(spark, data_dir),
                            TB.read_items(spark, data_dir), TB.read_shops(spark, data_dir),
                            TB.read_categories(spark, data_dir))


# Splits and the sparse dataset -----------------------------------------------------------

_SPLIT_COLUMNS = [*KEY, "split", "label"]


def _model_ready_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model-ready table as a plan for a single pass: nothing but the facts is stored."""
    return model_ready(S.features_plan(spark, data_dir))


def split_train_valid_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train / valid / test rows of the model-ready table, stored per split with all features."""
    from panelcast.operators.splits import split_train_valid_test as op

    last = S.history_end(spark, data_dir)
    stored = stage_write(op(_model_ready_plan(spark, data_dir), last - 1, last), "split_train_valid_test",
                         partition_by=["split"])
    return stored.select(*_SPLIT_COLUMNS)


def split_train_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train rows (all history) and unlabelled score rows (the forecast month), stored per split."""
    from panelcast.operators.splits import split_train_score as op

    stored = stage_write(op(_model_ready_plan(spark, data_dir), S.history_end(spark, data_dir) + 1),
                         "split_train_score", partition_by=["split"])
    return stored.select(*_SPLIT_COLUMNS)


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model feature's distribution in the forecast month departs from the training months."""
    from panelcast.operators.distributions import feature_drift
    from panelcast.operators.splits import split_train_score as op
    from panelcast.plans.features import DIMENSION_COLUMNS, MODEL_FEATURES

    rows = op(_model_ready_plan(spark, data_dir), _forecast_month(spark, data_dir))
    numbers = [c for c in MODEL_FEATURES if c not in DIMENSION_COLUMNS]
    return stage_write(feature_drift(rows, numbers, DIMENSION_COLUMNS), "feature_drift")


def _monthly_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_write(A.monthly_price_and_sales(TB.read_sales(spark, data_dir)), "monthly_raw")


def _forecast_month(spark: SparkSession, data_dir: str) -> int:
    return S.history_end(spark, data_dir) + 1


def _sparse_bounds(spark: SparkSession, data_dir: str) -> dict[str, tuple[int, int]]:
    """First and last block (exclusive) of each range of the sparse dataset."""
    end = _forecast_month(spark, data_dir)
    return {name: (D.SPARSE_FIRST if first is None else end - first, end - last)
            for name, first, last in D.SPARSE_RANGES}


def _scoring_set(spark: SparkSession, data_dir: str, monthly: DataFrame | None = None) -> DataFrame:
    from panelcast.operators.sparse import scoring_set

    monthly = _monthly_raw(spark, data_dir) if monthly is None else monthly
    return scoring_set(monthly, TB.read_requests(spark, data_dir), _forecast_month(spark, data_dir))


def sparse_dataset(spark: SparkSession, data_dir: str, first: int = D.SPARSE_FIRST, last: int | None = None,
                   share: float = D.ZERO_SHARE, seed: int = D.PADDING_SEED) -> DataFrame:
    """Raw monthly lags for observed keys in [first, last), padded to the zero share; stored.

    ``last`` is the forecast month unless given.
    """
    from panelcast.operators.sparse import sparse_dataset as op

    last = _forecast_month(spark, data_dir) if last is None else last
    rows, _, _ = op(_monthly_raw(spark, data_dir), S.items(spark, data_dir), first, last, share, seed)
    return stage_write(rows, f"sparse_{first}_{last}")


def sparse_scoring_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's raw price and quantity of the three previous months; stored."""
    return stage_write(_scoring_set(spark, data_dir), "scoring_set")


def sparse_split_export(spark: SparkSession, data_dir: str, share: float = D.ZERO_SHARE,
                        seed: int = D.PADDING_SEED) -> DataFrame:
    """The four padded ranges and the scoring set, stored; one summary row per range."""
    import logging

    from panelcast.operators.sparse import FIRST_LAG, is_zero_or_missing
    from panelcast.operators.sparse import sparse_dataset as op

    log = logging.getLogger("panelcast")
    monthly = _monthly_raw(spark, data_dir)
    items = S.items(spark, data_dir)
    summary = []
    for name, (first, last) in _sparse_bounds(spark, data_dir).items():
        rows, real, padding = op(monthly, items, first, last, share, seed)
        stored = stage_write(rows, f"sparse_export/{name}")
        before = stored.filter(~F.col("is_padding")).agg(F.avg(is_zero_or_missing(FIRST_LAG).cast("double"))).first()[0]
        after = stored.agg(F.avg(is_zero_or_missing(FIRST_LAG).cast("double"))).first()[0]
        log.info("%s: zero share of %s %.4f before padding, %.4f after", name, FIRST_LAG, before or 0.0, after or 0.0)
        summary.append((name, real, padding))
    stage_write(_scoring_set(spark, data_dir, monthly), "sparse_export/scoring")
    return spark.createDataFrame(summary, "split string, real_rows bigint, padding_rows bigint")


def zero_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-or-missing share of the first quantity lag for the sparse real rows and the scoring set."""
    from panelcast.operators.sparse import real_rows, zero_share_row

    monthly = _monthly_raw(spark, data_dir)
    return zero_share_row(real_rows(monthly, last=_forecast_month(spark, data_dir)), "sparse").unionByName(
        zero_share_row(_scoring_set(spark, data_dir, monthly), "scoring"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs of the sparse real rows: the three quantity lags and the clipped label."""
    from panelcast.operators.sparse import assemble_features as op
    from panelcast.operators.sparse import real_rows

    return op(real_rows(_monthly_raw(spark, data_dir), last=_forecast_month(spark, data_dir)))


# Models -----------------------------------------------------------------------------------

_REGISTRY = "model_registry"


def _sparse_range(spark: SparkSession, data_dir: str, name: str, monthly: DataFrame | None = None) -> DataFrame:
    from panelcast.operators.sparse import sparse_dataset as op

    first, last = _sparse_bounds(spark, data_dir)[name]
    monthly = _monthly_raw(spark, data_dir) if monthly is None else monthly
    rows, _, _ = op(monthly, S.items(spark, data_dir), first, last, D.ZERO_SHARE, D.PADDING_SEED)
    return stage_write(rows, f"sparse_{first}_{last}")


def _training_and_scoring(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training vectors (all history of the sparse dataset, padded again to the scoring set's zero share) and the scoring set."""
    from panelcast.models.forecast import repad, scoring_zero_share, sparse_training_vectors

    monthly = _monthly_raw(spark, data_dir)
    scoring = stage_write(_scoring_set(spark, data_dir, monthly), "scoring_set")
    rows = _sparse_range(spark, data_dir, "final_train", monthly)
    padded, _ = repad(rows, scoring_zero_share(scoring))
    return stage_write(sparse_training_vectors(padded), "sparse_training_vectors"), scoring


def _register(spark: SparkSession, name: str, model_path: str, data_dir: str, train_rmse: float) -> None:
    import time

    from panelcast.session import table_path

    row = [(name, model_path, data_dir, float(train_rmse), time.time_ns())]
    (spark.createDataFrame(row, "model string, model_path string, data_dir string, "
                                "train_rmse double, created_ns bigint")
     .write.mode("append").parquet(table_path(spark, _REGISTRY)))


def _latest_model(spark: SparkSession, name: str, data_dir: str):
    from pyspark.errors import AnalysisException

    from panelcast.session import table_path

    try:
        reg = spark.read.parquet(table_path(spark, _REGISTRY))
    except AnalysisException:
        return None
    return (reg.filter((F.col("model") == name) & (F.col("data_dir") == data_dir))
            .orderBy(F.desc("created_ns")).limit(1).first())


def gbt_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees on the sparse quantity lags; logs training RMSE, stores model and submission."""
    from panelcast.models import regression as R
    from panelcast.models.forecast import fit_and_report, forecast_requests
    from panelcast.sources.sinks import new_run_path, submission_write

    train, scoring = _training_and_scoring(spark, data_dir)
    model, train_rmse = fit_and_report(R.gbt_regressor(), train, "gbt")
    path = new_run_path(spark, "models/gbt")
    model.write().save(path)
    _register(spark, "gbt", path, data_dir, train_rmse)
    out = stage_write(forecast_requests(model, scoring), "forecast_gbt")
    submission_write(out, "submission_gbt")
    return out


def three_month_forecast(spark: SparkSession, data_dir: str, estimator=None) -> DataFrame:
    """Every request's sales in the next three months by one boosted model; each month's forecast is history for the next."""
    from panelcast.models import regression as R
    from panelcast.models.forecast import fit_and_report, forecast_ahead

    train, scoring = _training_and_scoring(spark, data_dir)
    model, _ = fit_and_report(estimator or R.gbt_regressor(), train, "gbt")
    return stage_write(forecast_ahead(model, scoring, _forecast_month(spark, data_dir), 3), "forecast_three_months")


def gbt_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees on the sparse price and quantity lags; logs training RMSE, stores the submission."""
    from panelcast.models import regression as R
    from panelcast.models.forecast import fit_and_report, repad, scoring_zero_share
    from panelcast.operators.sparse import COUNT_LAGS
    from panelcast.sources.sinks import submission_write

    features = [*(name.replace("cnt_day", "price") for name in COUNT_LAGS), *COUNT_LAGS]
    monthly = _monthly_raw(spark, data_dir)
    scoring = stage_write(_scoring_set(spark, data_dir, monthly), "scoring_set")
    rows, _ = repad(_sparse_range(spark, data_dir, "final_train", monthly), scoring_zero_share(scoring))
    model, _ = fit_and_report(R.gbt_regressor(), R.assemble(rows, features, "item_cnt_day"), "gbt with prices")
    scored = R.predict_clipped(model, R.assemble(scoring, features, keep=["ID"]), keep=["ID"])
    out = stage_write(scored.select("ID", F.col(R.PREDICTION).alias(TARGET)), "forecast_gbt_price")
    submission_write(out, "submission_gbt_price")
    return out


def dense_gbt_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees on the dense feature table's whole history; every request gets its pair's forecast."""
    from panelcast.models import regression as R
    from panelcast.models.forecast import fit_and_report
    from panelcast.operators.splits import split_train_score as op
    from panelcast.plans.features import MODEL_FEATURES
    from panelcast.sources.sinks import submission_write

    rows = stage_write(op(_model_ready_plan(spark, data_dir), _forecast_month(spark, data_dir)), "split_train_score",
                       partition_by=["split"])
    train = R.assemble(rows.where("split = 'train'"), MODEL_FEATURES, "label")
    model, _ = fit_and_report(R.gbt_regressor(), train, "dense gbt", fold=False)
    pairs = R.predict_clipped(model, R.assemble(rows.where("split = 'score'"), MODEL_FEATURES, keep=[SHOP, ITEM]),
                              keep=[SHOP, ITEM])
    scored = S.cleaned_requests(spark, data_dir).join(pairs, [SHOP, ITEM])
    out = stage_write(scored.select("ID", F.col(R.PREDICTION).alias(TARGET)), "forecast_dense_gbt")
    submission_write(out, "submission_dense_gbt")
    return out


def stock_level_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units that cover each request's sales of the forecast month with a probability of 50, 80 and 95%.

    The same method, fitted without the last month, is first tried on that month; its mean cost is logged next to that
    of stocking the same everywhere.
    """
    import logging

    from panelcast.models.stock_levels import mean_costs, stock_levels
    from panelcast.operators.splits import split_train_score as op
    from panelcast.plans.features import MODEL_FEATURES

    last = S.history_end(spark, data_dir)
    past = op(model_ready(feature_table_cutoff(spark, data_dir, last)).where(F.col(BLOCK) <= last), last + 1)
    train, month = past.where(F.col(BLOCK) < last), past.where(F.col(BLOCK) == last).withColumn("_sold", F.col("label"))
    costs = mean_costs(stock_levels(train, month, MODEL_FEATURES, ["_sold"]), "_sold", train)
    logging.getLogger("panelcast").info("last month: mean cost %.5f, of constant stock %.5f", *costs)
    stage_write(spark.createDataFrame([costs], "model_cost double, constant_cost double"), "metrics_stock_levels")

    rows = op(model_ready(S.stored_features(spark, data_dir)), last + 1)
    pairs = stock_levels(rows.where("split = 'train'"), rows.where("split = 'score'"), MODEL_FEATURES, [SHOP, ITEM])
    return stage_write(S.cleaned_requests(spark, data_dir).join(pairs, [SHOP, ITEM]).drop(SHOP, ITEM), "stock_levels")


def score_requests_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the latest stored boosted-tree model and score the requests as they are now.

    When no model was stored for these tables yet, one is fitted and stored first.
    """
    from pyspark.ml.regression import GBTRegressionModel

    from panelcast.models.forecast import forecast_requests
    from panelcast.sources.sinks import submission_write

    entry = _latest_model(spark, "gbt", data_dir)
    if entry is None:
        gbt_forecast(spark, data_dir)
        entry = _latest_model(spark, "gbt", data_dir)
    model = GBTRegressionModel.load(entry["model_path"])
    out = stage_write(forecast_requests(model, _scoring_set(spark, data_dir)), "forecast_gbt_reloaded")
    submission_write(out, "submission_gbt_reloaded")
    return out


def _linear_job(spark: SparkSession, data_dir: str, name: str, make_estimator) -> DataFrame:
    import json

    from panelcast.models.forecast import fit_and_report, forecast_requests, linear_coefficients
    from panelcast.sources.sinks import submission_write

    train, scoring = _training_and_scoring(spark, data_dir)
    model, train_rmse = fit_and_report(make_estimator(train), train, name)
    intercept, coefs = linear_coefficients(model)
    import logging

    logging.getLogger("panelcast").info("%s intercept %r coefficients %s", name, intercept, json.dumps(coefs))
    stage_write(spark.createDataFrame([(name, intercept, coefs, train_rmse)],
                                      "model string, intercept double, coefficients array<double>, train_rmse double"),
                f"metrics_{name}")
    out = stage_write(forecast_requests(model, scoring), f"forecast_{name}")
    submission_write(out, f"submission_{name}")
    return out


def linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares with an intercept on the sparse quantity lags; stores coefficients and submission."""
    from panelcast.models.regression import least_squares

    return _linear_job(spark, data_dir, "linear", lambda train: least_squares())


def ridge_forecast(spark: SparkSession, data_dir: str, alpha: float = D.RIDGE_ALPHA) -> DataFrame:
    """Ridge with penalty ``alpha`` on the sparse quantity lags; stores coefficients and submission."""
    from panelcast.models.regression import ridge

    return _linear_job(spark, data_dir, "ridge", lambda train: ridge(train, alpha))


def ensemble_average_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the clipped linear and boosted-tree forecasts fitted on the same rows; both components stored."""
    from panelcast.models import regression as R
    from panelcast.models.forecast import fit_and_report, scoring_vectors
    from panelcast.sources.sinks import submission_write

    train, scoring = _training_and_scoring(spark, data_dir)
    lin, _ = fit_and_report(R.least_squares(), train, "linear")
    gbt, _ = fit_and_report(R.gbt_regressor(), train, "gbt")
    parts = R.predict_each({"linear": lin, "boosted": gbt}, scoring_vectors(scoring)).select("ID", "linear", "boosted")
    parts = stage_write(parts.withColumn(TARGET, (F.col("linear") + F.col("boosted")) / 2.0), "forecast_components")
    out = parts.select("ID", TARGET)
    submission_write(out, "submission_ensemble")
    return out


def stacked_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear and boosted trees fitted on the 'train' range, blended by least squares fitted on the
    'valid' range, then refitted on all training months to forecast the requests."""
    from panelcast.models import regression as R
    from panelcast.models.forecast import fit_and_report, scoring_vectors, sparse_training_vectors
    from panelcast.sources.sinks import submission_write

    def fit_both(train: DataFrame) -> dict:
        return {"linear": fit_and_report(R.least_squares(), train, "stack linear")[0],
                "boosted": fit_and_report(R.gbt_regressor(), train, "stack gbt")[0]}

    train, valid = (stage_write(sparse_training_vectors(_sparse_range(spark, data_dir, name)), f"stack_{name}")
                    for name in ("train", "valid"))
    blend_rows = R.assemble(R.predict_each(fit_both(train), valid), ["linear", "boosted"], R.LABEL)
    blender, _ = fit_and_report(R.least_squares(), blend_rows, "stack blender")

    final, scoring = _training_and_scoring(spark, data_dir)
    base = R.predict_each(fit_both(final), scoring_vectors(scoring))
    out = R.predict_clipped(blender, R.assemble(base, ["linear", "boosted"], keep=["ID"]), keep=["ID"])
    out = stage_write(out.select("ID", F.col(R.PREDICTION).alias(TARGET)), "forecast_stacked")
    submission_write(out, "submission_stacked")
    return out


def backtest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares and boosted trees, fitted on the 'train' range, against the previous-month forecast: RMSE of
    each month of the 'valid' range."""
    from panelcast.models import regression as R
    from panelcast.models.forecast import fit_and_report, monthly_errors, sparse_training_vectors
    from panelcast.operators.sparse import real_rows

    monthly = _monthly_raw(spark, data_dir)
    train = stage_write(sparse_training_vectors(_sparse_range(spark, data_dir, "train", monthly)), "backtest_train")
    models = {"linear": fit_and_report(R.least_squares(), train, "linear")[0],
              "boosted": fit_and_report(R.gbt_regressor(), train, "gbt")[0]}
    real = real_rows(monthly, *_sparse_bounds(spark, data_dir)["valid"]).checkpoint(eager=True)
    return stage_write(monthly_errors(models, real), "backtest_models")


def gbt_tuning_time_split(spark: SparkSession, data_dir: str, depths=(3, 5), trees=(50, 100)) -> DataFrame:
    """Boosted-tree settings scored on the 'valid' range after fitting on 'train'; the best is refitted on
    'final_train' and forecasts the requests."""
    from panelcast.models import regression as R
    from panelcast.models.forecast import fit_and_report, forecast_requests, sparse_training_vectors
    from panelcast.sources.sinks import submission_write

    train = stage_write(sparse_training_vectors(_sparse_range(spark, data_dir, "train")), "tune_train")
    valid = stage_write(sparse_training_vectors(_sparse_range(spark, data_dir, "valid")), "tune_valid")
    results = []
    for depth in depths:
        for n in trees:
            model, _ = fit_and_report(R.gbt_regressor(trees=n, depth=depth), train, f"gbt depth {depth} trees {n}")
            results.append((depth, n, R.rmse_value(R.predict_clipped(model, valid))))
    best = min(results, key=lambda r: (r[2], r[0], r[1]))
    final = stage_write(sparse_training_vectors(_sparse_range(spark, data_dir, "final_train")), "tune_final")
    model, _ = fit_and_report(R.gbt_regressor(trees=best[1], depth=best[0]), final, "gbt tuned")
    scoring = _scoring_set(spark, data_dir)
    submission_write(stage_write(forecast_requests(model, scoring), "forecast_gbt_tuned"), "submission_gbt_tuned")
    rows = [(d, n, r, (d, n) == (best[0], best[1])) for d, n, r in results]
    return spark.createDataFrame(rows, "max_depth int, num_trees int, valid_rmse double, chosen boolean")


def _dense_backtest(spark: SparkSession, data_dir: str, estimator, name: str) -> DataFrame:
    from panelcast.models.forecast import dense_backtest
    from panelcast.operators.splits import split_train_valid_test as op
    from panelcast.plans.features import MODEL_FEATURES

    last = S.history_end(spark, data_dir)
    splits = stage_write(op(_model_ready_plan(spark, data_dir), last - 1, last), "split_train_valid_test",
                         partition_by=["split"])
    out, _ = dense_backtest(estimator, splits, MODEL_FEATURES)
    return stage_write(out, f"backtest_{name}")


def forecast_error_by_segment(spark: SparkSession, data_dir: str, estimator=None) -> DataFrame:
    """For which shops and item categories the dense boosted model errs in the last month, next to the previous month's sales.

    Price and revenue baselines, like the model, know the months before the last two only.
    """
    import logging

    from panelcast.models import regression as R
    from panelcast.models.forecast import fit_split, segment_errors
    from panelcast.operators.splits import split_train_valid_test as op
    from panelcast.plans.features import MODEL_FEATURES

    last = S.history_end(spark, data_dir)
    splits = op(model_ready(feature_table_cutoff(spark, data_dir)), last - 1, last)
    model = fit_split(estimator or R.gbt_regressor(), splits, MODEL_FEATURES)
    keep = [SHOP, "_category", "_previous"]
    test = splits.where("split = 'test'").withColumns({"_category": F.col(CATEGORY), "_previous": F.col(f"{TARGET}_lag_1")})
    scored = R.predict_clipped(model, R.assemble(test, MODEL_FEATURES, "label", keep=keep), keep=keep)
    scored = scored.checkpoint(eager=True)
    logging.getLogger("panelcast").info("last month: RMSE %.5f, of the training mean %.5f", R.rmse_value(scored), R.mean_rmse(
        splits.where("split = 'train'"), scored))
    return stage_write(segment_errors(scored, {"shop": SHOP, "category": "_category"}, R.LABEL, "_previous"), "forecast_errors")


def feature_importance(spark: SparkSession, data_dir: str, estimator=None, seed: int = D.MODEL_SEED) -> DataFrame:
    """How much the dense boosted model's error on the last two months grows when one feature's values are shuffled.

    Price and revenue baselines, like the model, know the months before these two only.
    """
    from panelcast.models import regression as R
    from panelcast.models.forecast import fit_split
    from panelcast.models.importance import shuffled_errors
    from panelcast.operators.splits import split_train_valid_test as op
    from panelcast.plans.features import MODEL_FEATURES

    last = S.history_end(spark, data_dir)
    splits = op(model_ready(feature_table_cutoff(spark, data_dir)), last - 1, last)
    model = fit_split(estimator or R.gbt_regressor(), splits, MODEL_FEATURES)
    held_out = splits.where("split in ('valid', 'test')")
    return stage_write(shuffled_errors(model, held_out, MODEL_FEATURES, "label", KEY, seed=seed), "feature_importance")


def dense_gbt_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees on the dense table's training months; RMSE per split."""
    from panelcast.models.regression import gbt_regressor

    return _dense_backtest(spark, data_dir, gbt_regressor(), "dense_gbt")


def linear_dense_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares on the dense table's training months; RMSE per split.

    Solved from distributed normal equations with a minimum-norm solve, since
    collinear dense features make the design singular.
    """
    import logging

    from panelcast.functions.columns import clip
    from panelcast.models.normal_equations import fit_least_squares
    from panelcast.operators.splits import split_train_valid_test as op
    from panelcast.plans.features import MODEL_FEATURES

    last = S.history_end(spark, data_dir)
    splits = stage_write(op(_model_ready_plan(spark, data_dir), last - 1, last), "split_train_valid_test",
                         partition_by=["split"])
    fit = fit_least_squares(splits.filter(F.col("split") == "train"), MODEL_FEATURES, "label")
    logging.getLogger("panelcast").info("dense linear intercept %r coefficients %s", fit.intercept, fit.coefficients)
    scored = splits.select("split", F.col("label"), clip(fit.prediction()).alias("_p"))
    out = scored.groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                      F.sqrt(F.avg(F.pow(F.col("label") - F.col("_p"), 2))).alias("rmse"))
    return stage_write(out, "backtest_dense_linear")


# Streaming ---------------------------------------------------------------------------------


def _stream_paths(spark: SparkSession, name: str, data_dir: str) -> tuple[str, str]:
    """Table and progress folder of a stream: the same for the same tables, so a restarted job goes on."""
    import hashlib

    from panelcast.session import table_path

    feed = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    stream = table_path(spark, f"streams/{name}-{feed}")
    return f"{stream}/table", f"{stream}/checkpoint"


def streaming_clean_sales_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the sales feed as a stream into an append-only table; returns the table."""
    from panelcast.streaming.sales_stream import stream_clean_sales

    sink, checkpoint = _stream_paths(spark, "clean_sales", data_dir)
    stream_clean_sales(spark, TB.table_pattern(data_dir, "sales"), sink, checkpoint)
    return spark.read.schema(TB.SALES_SCHEMA).parquet(sink)


def streaming_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned monthly totals per (block, shop, item) maintained from the sales feed."""
    from panelcast.streaming.sales_stream import current_totals, stream_monthly_totals

    log, checkpoint = _stream_paths(spark, "monthly_sales_sums", data_dir)
    stream_monthly_totals(spark, TB.table_pattern(data_dir, "sales"), log, checkpoint)
    return current_totals(spark, log, KEY, TARGET)


def streaming_shop_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop revenue per month maintained from the sales feed."""
    from panelcast.streaming.sales_stream import current_totals, stream_shop_month_revenue

    log, checkpoint = _stream_paths(spark, "shop_month_revenue_sums", data_dir)
    stream_shop_month_revenue(spark, TB.table_pattern(data_dir, "sales"), log, checkpoint)
    return current_totals(spark, log, (BLOCK, SHOP), "shop_month_revenue")


# Oracle in DuckDB SQL: the row counts of the five stage-one tables.
def _preprocess_stage_sql() -> str:
    from panelcast.operators.clean import CLEAN_SALES_SQL

    return f"""
SELECT 'sales' AS output_table, COUNT(*) AS row_count FROM ({CLEAN_SALES_SQL})
UNION ALL SELECT 'requests', COUNT(*) FROM forecast_requests
UNION ALL SELECT 'shops', COUNT(*) FROM (SELECT DISTINCT * FROM shops)
UNION ALL SELECT 'categories', COUNT(*) FROM (SELECT DISTINCT * FROM item_categories)
UNION ALL SELECT 'items', COUNT(*) FROM (SELECT DISTINCT * FROM item_catalog)
"""


PREPROCESS_STAGE_SQL = _preprocess_stage_sql()
