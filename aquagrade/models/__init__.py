"""Decision trees and linear classifiers: distributed training, scoring and explanation."""
