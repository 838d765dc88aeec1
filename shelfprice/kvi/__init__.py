"""Key value items (KVIs): the products that drive shoppers' perception of the chain's prices."""
