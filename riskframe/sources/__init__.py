"""Readers and writers: parquet tables, the bureau CSV export, CSV output, the
decision log and saved models."""
from riskframe.sources.csv_sink import write_csv
from riskframe.sources.decision_log import append_decisions, append_new_decisions, read_decision_log
from riskframe.sources.model_store import load_model, save_model
from riskframe.sources.tables import load_table

__all__ = [
    "write_csv",
    "append_decisions",
    "append_new_decisions",
    "read_decision_log",
    "load_table",
]
