"""Where report rows go: CSV exports, dated snapshot tables and keyed merges."""

from fleetcert.sinks.exports import export_csv, publish_snapshot, read_csv, read_snapshots
from fleetcert.sinks.storage import kept_folder, new_folder, shared_dir

__all__ = ["export_csv", "kept_folder", "new_folder", "publish_snapshot", "read_csv", "read_snapshots", "shared_dir"]
