"""Kafka and console sinks for job outputs.

Jobs always write to their own tables first, and a separate query forwards the rows from there, so
a broker outage delays delivery without losing data.
"""

from quotelytics.sources.tables import BatchTable, Table
from quotelytics.sources.topics import KafkaTopic
from quotelytics.streaming.app import StreamApp


def start_delivery(
    app: StreamApp, output: Table | BatchTable, topic: KafkaTopic
) -> None:
    """Produce each row of ``output`` to ``topic`` as a JSON object, at least once."""
    app.start(
        topic.json_writer(output.read_stream(app.spark)),
        f"{_output_name(output)}_to_{topic.name}",
    )


def start_printing(app: StreamApp, output: Table | BatchTable) -> None:
    """Print the first rows of each micro-batch of ``output`` to the console."""
    writer = output.read_stream(app.spark).writeStream.format("console")
    app.start(writer.option("truncate", "false"), f"{_output_name(output)}_to_console")


def _output_name(output: Table | BatchTable) -> str:
    return output.path.rpartition("/")[2]
