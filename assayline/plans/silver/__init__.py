"""The panel job: transform raw production records into a Silver table validated by a quality gate."""
