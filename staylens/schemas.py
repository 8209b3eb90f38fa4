"""Column names and types of the raw, silver and gold layers."""

from __future__ import annotations

# Raw monthly files: every value except the id, host id and load time is text.
RAW_TEXT_COLUMNS = [
    "last_scraped", "name", "host_name", "host_response_time", "host_response_rate", "host_is_superhost",
    "host_listings_count", "latitude", "longitude", "property_type", "room_type", "accommodates", "bathrooms",
    "bedrooms", "beds", "bed_type", "amenities", "price", "security_deposit", "cleaning_fee", "guests_included",
    "extra_people", "minimum_nights", "maximum_nights", "number_of_reviews", "review_scores_rating",
    "review_scores_accuracy", "review_scores_cleanliness", "review_scores_checkin", "review_scores_communication",
    "review_scores_location", "review_scores_value", "instant_bookable", "is_business_travel_ready",
    "cancellation_policy", "square_feet",
]

# All columns of the raw table, in stored order.
RAW_COLUMNS = ["id", "file_name", "loaded_at", *RAW_TEXT_COLUMNS[:2], "host_id", *RAW_TEXT_COLUMNS[2:]]

# The 34 columns that the analysis keeps, in file order (host_id .. cancellation_policy).
ANALYSIS_COLUMNS = [
    "host_id", "host_name", "host_response_time", "host_response_rate", "host_is_superhost", "host_listings_count",
    "latitude", "longitude", "property_type", "room_type", "accommodates", "bathrooms", "bedrooms", "beds",
    "bed_type", "amenities", "price", "security_deposit", "cleaning_fee", "guests_included", "extra_people",
    "minimum_nights", "maximum_nights", "number_of_reviews", "review_scores_rating", "review_scores_accuracy",
    "review_scores_cleanliness", "review_scores_checkin", "review_scores_communication", "review_scores_location",
    "review_scores_value", "instant_bookable", "is_business_travel_ready", "cancellation_policy",
]

MONEY_COLUMNS = ["price", "security_deposit", "cleaning_fee", "extra_people"]
FLAG_COLUMNS = ["host_is_superhost", "instant_bookable", "is_business_travel_ready"]
INT_COLUMNS = ["host_listings_count", "accommodates", "bedrooms", "beds", "guests_included", "minimum_nights",
               "maximum_nights", "number_of_reviews"]
SCORE_COLUMNS = ["review_scores_rating", "review_scores_accuracy", "review_scores_cleanliness",
                 "review_scores_checkin", "review_scores_communication", "review_scores_location",
                 "review_scores_value"]
DOUBLE_COLUMNS = ["latitude", "longitude", "bathrooms"] + SCORE_COLUMNS
CATEGORY_COLUMNS = ["host_response_time", "property_type", "room_type", "bed_type", "cancellation_policy"]

# Parsed types of the analysis columns (amenities becomes n_amenities).
MONEY_TYPE = "decimal(12,2)"

# Silver listing-month table, in stored order.
SILVER_COLUMNS = [
    "row_id", "host_id", "host_name", "host_response_time", "host_response_rate", "host_is_superhost",
    "host_listings_count", "latitude", "longitude", "property_type", "room_type", "accommodates", "bathrooms",
    "bedrooms", "beds", "bed_type", "price", "security_deposit", "cleaning_fee", "guests_included",
    "extra_people", "minimum_nights", "number_of_reviews", "review_scores_rating", "review_scores_accuracy",
    "review_scores_cleanliness", "review_scores_checkin", "review_scores_communication",
    "review_scores_location", "review_scores_value", "instant_bookable", "is_business_travel_ready",
    "cancellation_policy", "ano", "mes", "n_amenities",
]

HOST_ATTRIBUTES = ["host_name", "host_response_time", "host_response_rate", "host_listings_count"]
PROPERTY_ATTRIBUTES = ["property_type", "room_type", "accommodates", "bathrooms", "bedrooms", "beds", "bed_type",
                       "instant_bookable", "is_business_travel_ready", "cancellation_policy", "n_amenities"]
REVIEW_ATTRIBUTES = ["number_of_reviews"] + SCORE_COLUMNS
FACT_MEASURES = ["price", "security_deposit", "cleaning_fee", "guests_included", "minimum_nights"]

GOLD_TABLES = ["dim_hosts", "dim_locations", "dim_properties", "dim_reviews", "fact_ocorrencias"]
FACT_COLUMNS = ["srk_fact_id", "srk_host_id", "srk_property_id", "srk_location_id", "srk_review_id", "price",
                "security_deposit", "cleaning_fee", "guests_included", "minimum_nights", "ano", "mes"]
