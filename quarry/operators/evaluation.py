"""Model evaluation as aggregates over scored rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def regression_metrics(df: DataFrame, y: str, pred: str, by: list[str] | None = None) -> DataFrame:
    """n, MAE, MSE, RMSE and signed R2 = 1 - SSE / SST per group (null when SST is 0)."""
    g = list(by or [])
    e = F.col(y).cast("double") - F.col(pred)
    rows = df.filter(F.col(y).isNotNull() & F.col(pred).isNotNull())
    agg = rows.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"),
        F.var_pop(F.col(y).cast("double")).alias("_v"),
    )
    return agg.select(*g, "n", "mae", "mse", F.sqrt("mse").alias("rmse"), F.when(F.col("_v") > 0, F.lit(1.0) - F.col("mse") / F.col("_v")).alias("r2"))


def confusion_metrics(df: DataFrame, y: str, predicted: Column) -> DataFrame:
    """tp, fp, tn, fn with accuracy, precision, recall and F1 (null on zero denominators)."""
    a = F.col(y) == 1
    p = predicted == 1
    agg = df.filter(F.col(y).isNotNull()).agg(
        F.count_if(a & p).alias("tp"), F.count_if(~a & p).alias("fp"), F.count_if(~a & ~p).alias("tn"), F.count_if(a & ~p).alias("fn"),
    )
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ["tp", "fp", "tn", "fn"])
    precision = F.try_divide(tp, tp + fp)
    recall = F.try_divide(tp, tp + fn)
    return agg.select(
        *[F.col(c).cast("bigint") for c in ["tp", "fp", "tn", "fn"]],
        F.try_divide(tp + tn, tp + fp + tn + fn).alias("accuracy"), precision.alias("precision"), recall.alias("recall"),
        F.try_divide(2 * precision * recall, precision + recall).alias("f1"),
    )


def classify(prob: Column, threshold: float = 0.5, inclusive: bool = True) -> Column:
    """Probability to class: 1 at or above the threshold (or strictly above)."""
    return F.when(prob >= threshold if inclusive else prob > threshold, F.lit(1)).otherwise(F.lit(0))


def confusion_matrix(df: DataFrame, y: str, pred: str) -> DataFrame:
    """Predicted x actual counts, completed with zero cells for absent combinations."""
    classes = df.select(F.col(y).alias("c")).unionByName(df.select(F.col(pred).alias("c"))).filter(F.col("c").isNotNull()).distinct()
    cells = classes.select(F.col("c").alias("actual")).join(classes.select(F.col("c").alias("predicted")), how="cross")
    counts = df.groupBy(F.col(y).alias("actual"), F.col(pred).alias("predicted")).agg(F.count(F.lit(1)).alias("n"))
    return cells.join(counts, ["actual", "predicted"], "left").select("actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).alias("n"))


def decode_classes(df: DataFrame, probs: str, labels: list[str], id_col: str) -> tuple[DataFrame, DataFrame]:
    """Best class, its label and probability per row, and one row per class."""
    p = F.col(probs)
    top = F.array_max(p)
    cls = (F.array_position(p, top) - 1).cast("int")
    names = F.array(*[F.lit(x) for x in labels])
    best = df.select(id_col, cls.alias("predicted_class"), F.element_at(names, cls + 1).alias("label"), top.alias("probability"))
    long = df.select(id_col, F.posexplode(p).alias("class", "probability")).withColumn("label", F.element_at(names, F.col("class") + 1))
    return best, long


def learning_curves(logs: DataFrame, patience: int = 10, run: str = "run", epoch: str = "epoch", val_loss: str = "val_loss") -> DataFrame:
    """Best epoch per run (lowest validation loss, earliest on ties) and the epoch at
    which training would stop after ``patience`` epochs without improvement."""
    w = Window.partitionBy(run).orderBy(epoch).rowsBetween(Window.unboundedPreceding, -1)
    flagged = logs.withColumn("_best_before", F.min(val_loss).over(w)).withColumn(
        "_improved", F.col("_best_before").isNull() | (F.col(val_loss) < F.col("_best_before")))
    last_improvement = F.max(F.when(F.col("_improved"), F.col(epoch)))
    best = flagged.groupBy(run).agg(
        F.min_by(epoch, F.struct(F.col(val_loss), F.col(epoch))).alias("best_epoch"), F.min(val_loss).alias("best_val_loss"),
        last_improvement.alias("_last"), F.max(epoch).alias("_max"))
    return best.select(run, "best_epoch", "best_val_loss", F.least(F.col("_last") + patience, F.col("_max")).alias("stop_epoch"))


def model_table(fits: dict) -> list[tuple]:
    """Coefficient rows (model, term, estimate, std_error) side by side for several fits."""
    rows = []
    for name, fit in fits.items():
        for t, b, s in zip(fit.terms, fit.beta, fit.std_error):
            rows.append((name, t, float(b), float(s)))
    return rows


def solve_for(target: Column, intercept: float, others: dict[str, float], term_coef: float) -> Column:
    """Value of one term at which a linear predictor meets a target (null when its coefficient is 0)."""
    rest = F.lit(intercept)
    for c, b in others.items():
        rest = rest + F.lit(b) * F.col(c)
    return (target - rest) / F.lit(term_coef) if term_coef != 0 else F.lit(None).cast("double")


def likelihood_ratio(loglik_full: float, loglik_reduced: float, df_diff: int) -> tuple[float, float]:
    """LR statistic 2 (LL_full - LL_reduced) and its chi-square p-value (nested models)."""
    from quarry.functions.distributions import chi2_sf

    stat = 2.0 * (loglik_full - loglik_reduced)
    return stat, chi2_sf(stat, df_diff)
