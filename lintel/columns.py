"""Column names of the listings table, grouped by role."""

PRICE = "prix"
PROPERTY_TYPE = "type_bien"

# Columns that every extract must contain.
REQUIRED_COLUMNS = ("prix", "surface_m2", "ville")

# Attributes available at inference time. Only these columns, and the interactions derived
# from them, may be used as features: any other column leaks the target (price or property type).
NUMERIC_COLUMNS = ("surface_m2", "nb_chambres", "nb_salles_bain", "etage", "age_bien")
LOCATION_COLUMNS = ("ville", "quartier")
MODEL_INPUTS = NUMERIC_COLUMNS + LOCATION_COLUMNS

INTERACTIONS = ("surface_x_chambres", "surface_par_chambre", "ratio_chambres_bains")
NUMERIC_PREDICTORS = NUMERIC_COLUMNS + INTERACTIONS
PREDICTORS = NUMERIC_PREDICTORS + LOCATION_COLUMNS

# Boolean columns that count toward the luxury score.
AMENITIES = (
    "piscine",
    "ascenseur",
    "garage",
    "concierge",
    "terrasse",
    "jardin",
    "climatisation",
)

# Placeholder category for a missing location.
UNKNOWN_LOCATION = "inconnu"
