"""Load email templates from text files."""

from importlib import resources

from pyspark.sql import SparkSession

from minutebook.folders import Folder


def read_template(
    spark: SparkSession, resource_name: str, path: str | None = None
) -> str:
    """Read the template at ``path``, or the bundled ``resource_name`` if no path is given."""
    if path is None:
        return (resources.files("minutebook") / "templates" / resource_name).read_text(
            "utf-8"
        )
    folder, _, file_name = str(path).rpartition("/")
    return Folder(spark, folder or ".").read_text(file_name)
