"""Business rules for destination prediction. Operators take these as arguments."""

from typing import NamedTuple


class RareCategoryRule(NamedTuple):
    """Rule mapping values whose relative frequency among users is below `share` to `replacement`."""

    share: float
    replacement: str


# Fill values for a missing action, event category and marketing attribution.
DEFAULT_ACTION = "message"
MISSING = "missing"
UNTRACKED = "untracked"

# Expected action type of events with a null action.
DEFAULT_ACTION_TYPE = "message_post"

# Fixed type and detail overrides for actions that are logged without usable values.
ACTION_OVERRIDES = {
    "similar_listings_v2": {"action_type": "data", "action_detail": "similar_listings"},
    "lookup": {"action_type": "lookup", "action_detail": "lookup"},
    "track_page_view": {
        "action_type": "track_page_view",
        "action_detail": "track_page_view",
    },
}

# Device names by group. The groups overlap.
DEVICE_GROUPS = {
    "apple_device": ("Mac Desktop", "iPhone", "iPad Tablet", "iPodtouch"),
    "desktop_device": ("Mac Desktop", "Windows Desktop", "Chromebook", "Linux Desktop"),
    "tablet_device": ("Android App Unknown Phone/Tablet", "iPad Tablet", "Tablet"),
    "mobile_device": (
        "Android Phone",
        "iPhone",
        "Windows Phone",
        "Blackberry",
        "Opera Phone",
    ),
}

# Browsers that are merged into a single category, and that category's label.
MOBILE_BROWSERS = (
    "Mobile Safari",
    "Chrome Mobile",
    "IE Mobile",
    "Mobile Firefox",
    "Android Browser",
)
MOBILE = "Mobile"

# Long-tailed columns. Language is more predictive of destination, so its threshold is lower.
RARE_RULES = {
    "first_browser": RareCategoryRule(0.005, "Other"),
    "affiliate_provider": RareCategoryRule(0.005, "other"),
    "language": RareCategoryRule(0.001, "Other"),
    "action": RareCategoryRule(0.005, "Other"),
    "action_type": RareCategoryRule(0.005, "Other"),
    "action_detail": RareCategoryRule(0.005, "Other"),
    "device_type": RareCategoryRule(0.005, "Other"),
}

# Upper bucket edges for each activity metric.
ACTIVITY_EDGES = {
    "action_count": (17, 43, 97),
    "duration": (877166.25,),
    "avg_duration": (16553.7889474,),
}

# Percentiles used when the bucket edges are fitted from the data.
ACTIVITY_PERCENTILES = {
    "action_count": (25, 50, 75),
    "duration": (75,),
    "avg_duration": (75,),
}

# Ages in years: the maximum plausible age, the fill value for nulls, and the bucket edges.
AGE_CAP = 80.0
DEFAULT_AGE = 33.0
ADULT_AGE = 18
ADULT_AGE_EDGES = (33, 42)

# Baseline sign-up flow and language; users with any other value are flagged.
BASE_SIGNUP_FLOW = 0
BASE_LANGUAGE = "en"

# Holdout split settings, and the number of destinations predicted per user.
SEED = 2
HOLDOUT_SHARE = 0.2
TOP_K = 5

# Network and training hyperparameters. Short runs are used for checks and comparisons.
FIRST_LAYER_UNITS = 50
LAYER_GROWTH = 1.33
STEP_SIZE = 0.05
FULL_EPOCHS = 3000
SHORT_EPOCHS = 50
EVAL_INTERVAL = 10
PROBABILITY_FLOOR = 1e-10
