"""Fault-injection helpers that simulate a process crash."""

from quoteloom.streaming.inbox import Inbox


def stop(*_):
    raise RuntimeError("made-up stop")


class StoppingInbox(Inbox):
    """Fails its stream after a batch is processed but before Spark commits it, so the batch is replayed."""

    def start(self, df, handler, output_mode="append"):
        def process_and_fail(batch, batch_id):
            handler(batch, batch_id)
            stop()

        return super().start(df, process_and_fail, output_mode)
