"""Standard settings of the ready-to-run jobs (countries, dates, selectors, options).

These are the values a release of the example country uses; every operator
takes them as arguments, so other releases pass their own.
"""

# Country whose release the jobs build.
COUNTRY = "BN"
# First day of the history used by the ticket routes.
MIN_DATE = "2018-01-01"
# Monthly counts only look at tickets opened strictly after this moment.
MONTHLY_CUTOFF = "2018-12-31 00:00:00"
# Tag selectors and synonym merges of the merged-count inquiry.
SELECTORS = ["dog", "Wedding"]
MERGES = {"Dog care": ["Dog sitter", "Dog walking"]}
# Ordered answer options: label and the phrases that identify it.
ANSWER_OPTIONS = [("weekly", ["weekly", "every two weeks"]), ("once", ["once", "une fois"]), ("monthly", ["monthly"])]
# Tag categories by name terms (case-insensitive containment).
PET_CATEGORY = {"pets": ["dog", "cat"]}
CATEGORIES = {"pets": ["dog", "cat"], "care": ["sitter"]}
CATALOG_CATEGORIES = {"pets": ["dog", "cat"], "weddings": ["wedding", "bridal"]}
# Chart parameters.
MIN_REGIONS = 5
MIN_YEAR = 2019
MAP_YEAR = 2021
VOLUME_YEAR = 2021
MIN_TICKETS = 30
COUNT_FILE_YEAR = 2019
# Region merges: areas with these positions of each country fold into "<country>-X".
MERGE_POSITIONS = [1, 2, 3]
MERGED_SUFFIX = "-X"
