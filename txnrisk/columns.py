"""Column roles of the card-payment tables.

These are presets: every operator takes column names as arguments, and these
lists are what the standard feature sets pass.
"""

ID_COL = "TransactionID"
TIME_COL = "TransactionDT"
LABEL_COL = "isFraud"

# Key, time and label are never model inputs and are never pruned.
PROTECTED_COLS = (ID_COL, TIME_COL, LABEL_COL)

# Feature set v0: values divided by their group mean and deviation, per group key.
V0_RATIO_VALUES = ("TransactionAmt", "id_02", "D15", "dist1", "D4")
V0_RATIO_KEYS = ("card1", "card4")
# Feature set v0: group sizes, per key.
V0_COUNT_KEYS = ("card1", "card2", "card4")

# Feature set v0: categorical columns removed before modelling.
V0_LISTED_CATEGORICALS = (
    "id_12", "id_13", "id_14", "id_15", "id_16", "id_17", "id_18", "id_19", "id_20",
    "id_21", "id_22", "id_23", "id_24", "id_25", "id_26", "id_27", "id_28", "id_29",
    "id_30", "id_31", "id_32", "id_33", "id_34", "id_35", "id_36", "id_37", "id_38",
    "DeviceType", "DeviceInfo", "ProductCD",
    "card1", "card2", "card3", "card4", "card5", "card6",
    "addr1", "addr2", "P_emaildomain", "R_emaildomain",
    "M1", "M2", "M3", "M4", "M5", "M6", "M7", "M8", "M9",
)

# Feature set v1: base columns kept from the transaction table.
V1_BASE_COLS = (
    "TransactionAmt", "ProductCD",
    "card1", "card2", "card3", "card4", "card5", "card6",
    "addr1", "addr2", "dist1", "dist2",
    "P_emaildomain", "R_emaildomain",
)
# Feature set v1: mail-domain columns split into first label and remainder.
V1_DOMAIN_COLS = ("P_emaildomain", "R_emaildomain")
# Feature set v1: columns encoded with first-appearance codes.
V1_CATEGORICAL_COLS = (
    "ProductCD", "card4", "card6",
    "P_emaildomain_first", "P_emaildomain_rest", "R_emaildomain_first", "R_emaildomain_rest",
)

# Raw categorical columns reported by value counts.
RAW_CATEGORICAL_COLS = ("ProductCD", "card4", "card6", "P_emaildomain", "R_emaildomain")

# Numeric base columns summarised for train.
BASE_NUMERIC_COLS = ("TransactionAmt", "card1", "card2", "card3", "card5", "addr1", "addr2", "dist1", "dist2")

# Numeric columns with approximate quartiles.
QUARTILE_COLS = ("TransactionAmt", "dist1", "D4", "D15", "C1")

# Validation settings of the standard runs.
HOLDOUT_VALID_FRACTION = 0.26
N_FOLDS = 5
NEGATIVE_SAMPLE_SEED = 1234
