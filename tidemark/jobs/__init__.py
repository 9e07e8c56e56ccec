"""Jobs that update a deployment's store and publish from it. Each can be rerun after an interruption."""
