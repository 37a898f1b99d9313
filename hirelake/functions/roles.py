"""Job roles covered by the reports."""

from hirelake.functions.sqltext import literals

CONTROL_ROLE = "backend"
OTHER_ROLE = "other"
FOCUS_ROLE = "data_engineer"

# Display names in report order: the data and AI cluster, its control group, then all other roles.
ROLE_LABELS = {
    "data_engineer": "Data Engineer",
    "data_analyst": "Data Analyst",
    "data_scientist": "Data Scientist",
    "ml_engineer": "ML Engineer",
    "algorithm_engineer": "Algorithm Engineer",
    "ai_engineer": "AI Engineer",
    CONTROL_ROLE: "Backend Control",
    OTHER_ROLE: "Other",
}
ROLES = tuple(role for role in ROLE_LABELS if role != OTHER_ROLE)
CLUSTER_ROLES = tuple(role for role in ROLES if role != CONTROL_ROLE)


def is_reported(role: str) -> str:
    """Check whether a role is one of the seven reported roles."""
    return f"{role} IN ({literals(ROLES)})"


def in_cluster(role: str) -> str:
    """Check whether a role belongs to the data and AI cluster."""
    return f"{role} IN ({literals(CLUSTER_ROLES)})"


def report_order(role: str) -> str:
    """Return a role's 1-based sort position in reports, with ``other`` last."""
    return f"int(array_position(array({literals(ROLE_LABELS)}), {role}))"


def role_label(role: str) -> str:
    """Return a role's display name."""
    return f"coalesce(get(array({literals(ROLE_LABELS.values())}), {report_order(role)} - 1), {role})"
