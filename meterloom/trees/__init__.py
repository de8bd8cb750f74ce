"""The array steps that a task runs on one hourly series: grow trees and walk them."""
