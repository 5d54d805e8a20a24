"""Models trained on the cinema chain's tables. Each job saves its model in ``output_dir``.

The prediction jobs hold out part of the labelled data and return predictions for it, so that model
quality can be evaluated on every run.
"""
