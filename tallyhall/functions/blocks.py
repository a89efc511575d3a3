"""Political blocks and their display styles for charts and maps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhall.functions.basics import as_column, translate

OTHER_BLOCK = "autre"

# Display label and colour of each political block, from left to right.
BLOCK_STYLES = {
    "extreme_gauche": ("Extreme gauche", "#8B0000"),
    "gauche": ("Gauche", "#E3001B"),
    "centre": ("Centre", "#FF9900"),
    "droite": ("Droite", "#003189"),
    "droite_nationale": ("Droite nationale", "#0D2680"),
    "autre": ("Autre", "#808080"),
}


def block_label(block: Column | str) -> Column:
    """Return the block's display label, falling back to its code for unknown blocks."""
    labels = {code: label for code, (label, _) in BLOCK_STYLES.items()}
    return F.coalesce(translate(block, labels), as_column(block))


def block_colour(block: Column | str) -> Column:
    """Return the block's colour as ``#RRGGBB``, or null for unknown blocks."""
    return translate(
        block, {code: colour for code, (_, colour) in BLOCK_STYLES.items()}
    )
