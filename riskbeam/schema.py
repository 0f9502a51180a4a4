"""Column layout, column groups and constants of the application table."""

from __future__ import annotations

from pyspark.sql import types as T

ID = "application_id"
TARGET = "TARGET"

# The 37-column application layout, in delivered order, with its Spark types.
LAYOUT: list[tuple[str, T.DataType]] = [
    ("TARGET", T.IntegerType()),
    ("NAME_CONTRACT_TYPE", T.StringType()),
    ("CODE_GENDER", T.StringType()),
    ("FLAG_OWN_CAR", T.StringType()),
    ("FLAG_OWN_REALTY", T.StringType()),
    ("CNT_CHILDREN", T.IntegerType()),
    ("AMT_INCOME_TOTAL", T.DoubleType()),
    ("AMT_CREDIT", T.DoubleType()),
    ("AMT_ANNUITY", T.DoubleType()),
    ("NAME_INCOME_TYPE", T.StringType()),
    ("NAME_EDUCATION_TYPE", T.StringType()),
    ("NAME_FAMILY_STATUS", T.StringType()),
    ("NAME_HOUSING_TYPE", T.StringType()),
    ("DAYS_BIRTH", T.IntegerType()),
    ("DAYS_EMPLOYED", T.IntegerType()),
    ("FLAG_MOBIL", T.IntegerType()),
    ("FLAG_EMP_PHONE", T.IntegerType()),
    ("FLAG_WORK_PHONE", T.IntegerType()),
    ("FLAG_CONT_MOBILE", T.IntegerType()),
    ("FLAG_PHONE", T.IntegerType()),
    ("CNT_FAM_MEMBERS", T.DoubleType()),
    ("REGION_RATING_CLIENT", T.IntegerType()),
    ("REGION_RATING_CLIENT_W_CITY", T.IntegerType()),
    ("REG_REGION_NOT_LIVE_REGION", T.IntegerType()),
    ("REG_REGION_NOT_WORK_REGION", T.IntegerType()),
    ("ORGANIZATION_TYPE", T.StringType()),
    ("FLAG_DOCUMENT_2", T.IntegerType()),
    ("FLAG_DOCUMENT_3", T.IntegerType()),
    ("FLAG_DOCUMENT_4", T.IntegerType()),
    ("FLAG_DOCUMENT_5", T.IntegerType()),
    ("FLAG_DOCUMENT_6", T.IntegerType()),
    ("FLAG_DOCUMENT_7", T.IntegerType()),
    ("FLAG_DOCUMENT_8", T.IntegerType()),
    ("FLAG_DOCUMENT_9", T.IntegerType()),
    ("FLAG_DOCUMENT_10", T.IntegerType()),
    ("FLAG_DOCUMENT_11", T.IntegerType()),
    ("FLAG_DOCUMENT_12", T.IntegerType()),
]

LAYOUT_COLUMNS = [name for name, _ in LAYOUT]
LAYOUT_TYPES = dict(LAYOUT)
LAYOUT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LAYOUT])

TEXT_COLUMNS = [n for n, t in LAYOUT if isinstance(t, T.StringType)]
INT_COLUMNS = [n for n, t in LAYOUT if isinstance(t, T.IntegerType)]
DOUBLE_COLUMNS = [n for n, t in LAYOUT if isinstance(t, T.DoubleType)]
NUMERIC_COLUMNS = [n for n, t in LAYOUT if not isinstance(t, T.StringType)]

# Loaded but never model inputs.
NOT_MODEL_INPUTS = ["TARGET", "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE"]
MODEL_INPUT_COLUMNS = [c for c in LAYOUT_COLUMNS if c not in NOT_MODEL_INPUTS]

# Two-valued categories used as plain index codes, and many-valued ones that are one-hot encoded.
INDEXED_COLUMNS = ["NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY"]
ONE_HOT_COLUMNS = ["NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE", "ORGANIZATION_TYPE"]
ENCODED_COLUMNS = INDEXED_COLUMNS + ONE_HOT_COLUMNS

# Numeric layout columns that enter the feature vector as they are (DAYS_EMPLOYED after repair).
RAW_NUMERIC_FEATURES = [c for c in NUMERIC_COLUMNS if c not in ("TARGET", "DAYS_BIRTH")]

# Engineered columns.
AGE = "AGE"
ANOMALY_FLAG = "DAYS_EMPLOYED_ANOM"
AGE_BAND = "age_band"
RATIO_FEATURES = ["CREDIT_INCOME_PERCENT", "ANNUITY_INCOME_PERCENT", "CREDIT_TERM", "DAYS_EMPLOYED_PERCENT"]
DERIVED_FEATURES = [AGE, ANOMALY_FLAG, AGE_BAND] + RATIO_FEATURES

# The 33 numeric model inputs, in feature-vector order without the encoded categories.
NUMERIC_MODEL_INPUTS = RAW_NUMERIC_FEATURES + DERIVED_FEATURES

# Value of DAYS_EMPLOYED that stands for "not employed", and what it is repaired to.
EMPLOYMENT_SENTINEL = 365243
SENTINEL_REPLACEMENT = 0

# Age band edges in years: [0, 25), [25, 35), [35, 55), [55, 100].
AGE_SPLITS = [0.0, 25.0, 35.0, 55.0, 100.0]
# DAYS_BIRTH range that gives an age inside the bands.
DAYS_BIRTH_MIN = -36500
DAYS_BIRTH_MAX = 0

# Model settings of the study: elastic net with this penalty and mixing.
DEFAULT_REG_PARAM = 0.3
ELASTIC_NET_PARAM = 0.8
DEFAULT_THRESHOLD = 0.5
WEAK_REG_PARAM = 0.01
WEAK_THRESHOLD = 0.1

# Working-set sizes of the exploration and the training programs.
EXPLORATION_ROWS = 1000
TRAINING_ROWS = 10000

# Request stream columns ahead of the 36 feature columns.
REQUEST_KEY_COLUMNS = ["request_id", "application_id", "submitted_at", "received_at", "channel"]
OUTCOME_COLUMNS = ["application_id", "observed_at", "TARGET", "source", "days_past_due"]
