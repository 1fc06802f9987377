"""Data dictionary for the silver tables. The descriptions are stored as column comments."""

_LISTING_ID_COMMENT = (
    "Number under which the rental site keeps the listing, as the feed wrote it."
)
_LATITUDE_COMMENT = "Degrees north of the equator; negative in the south."
_LONGITUDE_COMMENT = "Degrees east of the prime meridian; negative in the west."
_ZIP_CODE_COMMENT = "Five-digit postal code taken from the street address."

COLUMN_COMMENTS = {
    "listings": {
        "id": _LISTING_ID_COMMENT,
        "description": "Headline that the host gave the listing, or 'None'.",
        "latitude": _LATITUDE_COMMENT,
        "longitude": _LONGITUDE_COMMENT,
        "room_type": "What the guest rents, such as a whole home or a private room, or 'None'.",
        "price": "Price of one night, as the feed wrote it.",
        "listing_address": "Street address found for the listing's coordinates.",
        "zip_code": _ZIP_CODE_COMMENT,
    },
    "crimes": {
        "id_crime": "Number of the police report.",
        "crime_code": "Police code of the main offence.",
        "crime_description": "The main offence in words.",
        "vict_age": "Age of the victim as reported; 0 means unknown.",
        "vict_sex": "Sex of the victim as reported.",
        "latitude": _LATITUDE_COMMENT,
        "longitude": _LONGITUDE_COMMENT,
        "crime_address": "Street address found for the block where the crime happened.",
        "zip_code": _ZIP_CODE_COMMENT,
        "occur_timestamp": "Local clock time at which the crime happened.",
        "previous_date": "Time of the crime that came before this one in the same zip code.",
        "diff_days": "Days since the previous crime in the same zip code, rounded to a whole number.",
        "mtbc_in_days": "Mean time between crimes: the rounded mean of diff_days over the zip code.",
    },
    "comments": {
        "listing_id": _LISTING_ID_COMMENT,
        "all_comments": "Everything that guests wrote about the listing, oldest first.",
    },
}
