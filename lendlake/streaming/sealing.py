"""Crypto-shredding for streams that hold customer data in keyed state.

Spark cannot purge a key from state store files, so these streams pseudonymize state keys with a
keyed hash and encrypt the rows. An erasure destroys the secret, making all of that state unreadable
at once. The next start creates a new secret and checkpoint, then rebuilds the state from the input
files, excluding erased customers.
"""

from __future__ import annotations

import secrets
from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.folders import Folder
from lendlake.streaming.base import Stream
from lendlake.streaming.sinks import AppendTable

_SECRET_FILE = "_SECRET"


class SealedStream(Stream):
    """A stream with encrypted state. Input files must be retained for replay after an erasure."""

    _secret: str

    @abstractmethod
    def start_over(self) -> AppendTable:
        """Prepare the output table for a full replay of the input and return the table."""

    def pseudonym(self, *columns: str) -> Column:
        """Return a deterministic keyed hash of ``columns``, or null if any of them is null."""
        column_hashes = [F.sha2(F.col(name).cast("string"), 256) for name in columns]
        return F.unhex(F.sha2(F.concat(F.lit(self._secret), *column_hashes), 256))

    def sealed(self, *columns: str) -> Column:
        return F.aes_encrypt(
            F.to_json(F.struct(*columns)), F.unhex(F.lit(self._secret))
        )

    def unsealed(self, df: DataFrame, **schemas: str) -> DataFrame:
        """Decrypt each column named in ``schemas`` and replace it with the fields of its schema."""
        for name, schema in schemas.items():
            plaintext = F.aes_decrypt(name, F.unhex(F.lit(self._secret))).cast("string")
            df = df.select("*", F.inline(F.array(F.from_json(plaintext, schema)))).drop(
                name
            )
        return df

    def open_checkpoint(self) -> tuple[str, int]:
        folder = Folder(self.spark, self.folder)
        destroy_outdated_secret(folder, self.mart.erasures())
        if not (metadata := folder.read_note(_SECRET_FILE)):
            metadata = {
                "secret": secrets.token_hex(32),
                "checkpoint": f"_checkpoint-{secrets.token_hex(8)}",
                "first_batch": self.start_over().last_batch() + 1,
                "erasures": self.mart.erasures(),
            }
            folder.write_note(_SECRET_FILE, metadata)
        self._secret = metadata["secret"]
        return metadata["checkpoint"], metadata["first_batch"]


def destroy_outdated_secret(stream_folder: Folder, erasure_count: int) -> None:
    """Clear a stream's secret if customers have been erased since its state was initialized."""
    metadata = stream_folder.read_note(_SECRET_FILE)
    if metadata and metadata["erasures"] != erasure_count:
        stream_folder.write_note(_SECRET_FILE, {})
