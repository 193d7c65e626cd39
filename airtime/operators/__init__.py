"""DataFrame -> DataFrame operators of the exposure pipeline and its audits."""
