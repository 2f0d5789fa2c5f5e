"""Column helpers shared by the operators."""
from .payloads import (elements, is_number_type, json_decimal, json_number, json_string, json_text, members, value_type,
                       with_json)

__all__ = [
    
    
    
    "elements", "is_number_type", "json_decimal", "json_number", "json_string", "json_text", "members", "value_type",
    "with_json",
    
]
