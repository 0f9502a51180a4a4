"""The model's inputs and evaluation figures in plain Python, independent of the library's own functions."""

from __future__ import annotations

import math
from collections import Counter

TEXTS = ["NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY", "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE", "ORGANIZATION_TYPE"]
UNUSED = {"TARGET", "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE"}


def usable(row: dict) -> bool:
    return (row["TARGET"] in (0, 1) and all(v is not None for c, v in row.items() if c not in UNUSED)
            and -36500 <= row["DAYS_BIRTH"] < 0 and row["AMT_INCOME_TOTAL"] != 0 and row["AMT_CREDIT"] != 0)


def table(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def applications(spark, root: str) -> list[dict]:
    """Usable applications, each once."""
    rows = {r["application_id"]: r for r in table(spark.read.parquet(f"{root}/loan_applications.parquet"))}
    return [r for r in rows.values() if usable(r)]


def categories(rows: list[dict]) -> dict[str, list[str]]:
    """Values of each encoded column, most frequent first, ties by code points."""
    counts = {c: Counter(r[c] for r in rows) for c in TEXTS}
    return {c: [v for v, _ in sorted(n.items(), key=lambda kv: (-kv[1], kv[0]))] for c, n in counts.items()}


def inputs(row: dict, values: dict[str, list[str]]) -> dict[str, float]:
    """Feature slots by name; a one-hot slot is column=value."""
    age, days = row["DAYS_BIRTH"] / -365.0, 0 if row["DAYS_EMPLOYED"] == 365243 else row["DAYS_EMPLOYED"]
    out = {c: float(v) for c, v in row.items() if isinstance(v, (int, float)) and c not in ("TARGET", "DAYS_BIRTH", "application_id", "request_id")}
    out["DAYS_EMPLOYED"] = float(days)
    out |= {c: float(values[c].index(row[c])) for c in TEXTS[:4]}
    out |= {f"{c}={v}": float(row[c] == v) for c in TEXTS[4:] for v in values[c][:-1]}
    return out | {
        "AGE": age, "DAYS_EMPLOYED_ANOM": float(row["DAYS_EMPLOYED"] == 365243), "age_band": float(sum(age >= edge for edge in (25, 35, 55))),
        "CREDIT_INCOME_PERCENT": row["AMT_CREDIT"] / row["AMT_INCOME_TOTAL"], "ANNUITY_INCOME_PERCENT": row["AMT_ANNUITY"] / row["AMT_INCOME_TOTAL"],
        "CREDIT_TERM": row["AMT_ANNUITY"] / row["AMT_CREDIT"], "DAYS_EMPLOYED_PERCENT": days / row["DAYS_BIRTH"]}


def log_odds(row: dict, values: dict[str, list[str]], weights: dict[str, float]) -> float:
    found = inputs(row, values)
    return weights["(intercept)"] + sum(w * found[name] for name, w in weights.items() if name != "(intercept)")


def probability(row: dict, values: dict[str, list[str]], weights: dict[str, float]) -> float:
    return 1 / (1 + math.exp(-log_odds(row, values, weights)))


def roc_area(pairs: list[tuple[float, int]]) -> float:
    """Share of (default, repaid) pairs in which the default has the higher probability; ties count half."""
    bad, good = [p for p, y in pairs if y == 1], [p for p, y in pairs if y == 0]
    return sum((b > g) + 0.5 * (b == g) for b in bad for g in good) / (len(bad) * len(good))


def log_loss(pairs: list[tuple[float, int]]) -> float:
    return sum(-math.log(p if y == 1 else 1 - p) for p, y in pairs) / len(pairs)
