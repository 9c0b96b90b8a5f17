"""Expressions over quality classes and their probabilities."""

from aquagrade.water import CLASS_NAMES, CLASSES, LABEL

PROBABILITY_COLUMNS = tuple(f"proba_{label}" for label in CLASSES)
PREDICTION_COLUMNS = (*PROBABILITY_COLUMNS, "y_pred", "y_pred_confidence")
CLASS_COUNT_COLUMNS = tuple(f"n_{name.lower()}" for name in CLASS_NAMES.values())
CLASS_SHARE_COLUMNS = tuple(f"share_{name.lower()}" for name in CLASS_NAMES.values())


def per_class(template: str) -> list[str]:
    """Build one expression per class, replacing `{k}` with the class label."""
    return [template.format(k=label) for label in CLASSES]


def class_name(label: str = LABEL) -> str:
    """Map a class label to its name, or to null if the label is unknown."""
    branches = " ".join(
        f"WHEN {code} THEN '{name}'" for code, name in CLASS_NAMES.items()
    )
    return f"CASE {label} {branches} END"


def class_probability(label: str) -> str:
    """Return the row's probability for the class given by the `label` expression."""
    return f"CASE {label} {' '.join(per_class('WHEN {k} THEN proba_{k}'))} END"


def confidence() -> str:
    """Return the row's highest class probability."""
    return f"greatest({', '.join(PROBABILITY_COLUMNS)})"


def most_probable_class() -> str:
    """Return the class with the highest probability, breaking ties by lowest label."""
    return f"CASE {confidence()} {' '.join(per_class('WHEN proba_{k} THEN {k}'))} END"
